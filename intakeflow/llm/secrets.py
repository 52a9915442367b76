"""Finding credentials in texts, by pattern and by entropy.

Everything is built from Spark's own functions.  Patterns find assignments,
access keys and long hexadecimal strings.  Among other long strings of mixed
characters, those with a window of high Shannon entropy are taken for secrets.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: what to look for, and how long the whole match or one group of it must be."""

    kind: str
    regex: str
    least: int
    group: int = 0


ASSIGNMENT = Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2)
ACCESS_KEY = Pattern("access", r"AKIA[A-Z0-9]+", 16)
HEX_STRING = Pattern("hex", r"[0-9a-f]{32,}", 32)  # shorter runs cannot count, so they need not be listed
PATTERNS = (ASSIGNMENT, ACCESS_KEY, HEX_STRING)

# Runs of key characters with at least one letter and one digit.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"

# Least entropy in bits per character of a window, by the characters that the string is made of.
CLASSES = ((r"^[0-9A-Fa-f]+$", 3.0), (r"^[0-9a-z]+$|^[0-9A-Z]+$", 3.5), (r"^.+$", 3.7))

# Strings that look random and are public: UUIDs, dates with times, digests named as such, web paths.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-]?[0-9]{2}[_-]?[0-9]{2}([_-]?[0-9]{2})?(Z|[+-][0-9]{2,4})?$",
    r"^sha1[_-]([0-9a-f]{40}|[A-Za-z0-9+/]{27})$",
    r"^sha256[_-]([0-9a-f]{64}|[A-Za-z0-9+/]{43})$",
    r"^sha512[_-]([0-9a-f]{128}|[A-Za-z0-9+/]{86})$",
    r"^/?([a-z]+[/_-])+[0-9a-z]{0,8}/?$",
)

WINDOW = 20
BLOCK = 256

SPAN = "struct<kind:string,order:int,start:int,end:int>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body's own lambdas read it."""
    return F.get(F.transform(F.array(value), body), 0)


def _scan(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, every one made by ``step`` from the state before and the item.

    States are gathered in blocks, so that a long array is not copied for each of its items.
    """

    def block(states: Column, part: Column) -> Column:
        before = F.element_at(F.element_at(states, -1), -1)
        return F.concat(states, F.array(F.aggregate(part, F.array(before), lambda done, item: F.concat(done, F.array(step(F.element_at(done, -1), item))))))

    parts = _let(items, lambda all_items: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(all_items, i, BLOCK)))
    states = F.aggregate(parts, F.array(F.array(first)), block)
    # Every block begins with the last state of the one before.
    return F.flatten(F.transform(states, lambda done: F.slice(done, F.lit(2), F.size(done))))


def _matches(text: Column, regex: str, group: int) -> Column:
    """Every match of ``regex``: its start and end in code points, the whole of it, and one group."""
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    inner = F.regexp_extract_all(text, F.lit(regex), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, regex, -1), F.length)

    def placed(items: Column) -> Column:
        def step(before: Column, item: Column) -> Column:
            start = before["end"] + item["gap"]
            return F.struct(start.alias("start"), (start + F.coalesce(F.length(item["whole"]), F.lit(0))).alias("end"))

        ends = _scan(items, F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")), step)
        return F.zip_with(ends, items, lambda at, item: F.struct(at["start"].alias("start"), at["end"].alias("end"), item["whole"].alias("whole"), item["part"].alias("part")))

    spans = _let(F.arrays_zip(gaps.alias("gap"), found.alias("whole"), inner.alias("part")), placed)
    return F.filter(spans, lambda s: s["whole"].isNotNull())


def _random_part(value: Column) -> Column:
    """First and last-plus-one character of the windows of ``value`` whose entropy reaches the bound of its class, or null.

    The window moves one character at a time.  Its entropy is log2(n) minus
    the mean of count * log2(count), and a step changes the counts of two
    characters only.
    """
    bound = F.lit(None).cast("double")
    for regex, bits in reversed(CLASSES):
        bound = F.when(value.rlike(regex), F.lit(bits)).otherwise(bound)
    table = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 2)])

    def times(where: Column, character: Column) -> Column:
        return F.length(where) - F.length(F.replace(where, character, F.lit("")))

    def step(done: Column, new: Column) -> Column:
        """Let a character in, and the one that is a window's length behind out."""
        held, at = done["held"], done["at"] + 1
        count = times(held, new)
        total = done["total"] + F.get(table, count + 1) - F.get(table, count)
        left = times(F.concat(held, new), F.left(held, F.lit(1)))
        full = F.length(held) == WINDOW
        total = F.when(full, total + F.get(table, left - 1) - F.get(table, left)).otherwise(total)
        return F.struct(
            done["bound"].alias("bound"),
            at.alias("at"),
            F.when(full, F.concat(F.substring(held, 2, WINDOW), new)).otherwise(F.concat(held, new)).alias("held"),
            total.alias("total"),
            # What the window before has shown.
            F.when(_high(done) & done["first"].isNull(), done["at"] - WINDOW).otherwise(done["first"]).alias("first"),
            F.when(_high(done), done["at"]).otherwise(done["last"]).alias("last"),
        )

    def _high(done: Column) -> Column:
        return (done["at"] >= WINDOW) & (F.lit(math.log2(WINDOW)) - done["total"] / WINDOW >= done["bound"])

    def finish(done: Column) -> Column:
        first = F.when(_high(done) & done["first"].isNull(), done["at"] - WINDOW).otherwise(done["first"])
        return F.struct(first.alias("first"), F.when(_high(done), done["at"]).otherwise(done["last"]).alias("last"))

    nothing = F.lit(None).cast("int")
    state = F.struct(bound.alias("bound"), F.lit(0).alias("at"), F.lit("").alias("held"), F.lit(0.0).alias("total"), nothing.alias("first"), nothing.alias("last"))
    return F.aggregate(F.split(value, ""), state, step, finish)


def secret_spans(text: Column, allowed: tuple[str, ...] = ALLOWED) -> Column:
    """All secrets in a text as an array of structs ``kind``, ``order``, ``start``, ``end``, by start, then kind.

    Offsets count code points, the end is exclusive.  Kinds are those of
    :data:`PATTERNS` and ``entropy``, numbered in this order.  Strings that
    match one of ``allowed`` are no entropy finding.  Matches of one kind do
    not overlap; those of different kinds may.  Null and empty texts have none.
    """
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for number, p in enumerate(PATTERNS):
        kept = _long_enough(_matches(text, p.regex, p.group), p.least)
        found.append(F.when(text.rlike(p.regex), _labelled(kept, p.kind, number)).otherwise(none))
    random = F.filter(_matches(text, CANDIDATE, 0), lambda s: ~_any_match(s["whole"], allowed))
    parts = F.transform(random, lambda s: F.struct(s["start"].alias("start"), _random_part(s["whole"]).alias("part")))
    parts = F.filter(parts, lambda s: s["part"]["first"].isNotNull())
    parts = F.transform(parts, lambda s: F.struct((s["start"] + s["part"]["first"]).alias("start"), (s["start"] + s["part"]["last"]).alias("end")))
    found.append(F.when(text.rlike(CANDIDATE), _labelled(parts, "entropy", len(PATTERNS))).otherwise(none))
    by_start = F.transform(F.concat(*found), lambda s: F.struct(s["start"], s["order"], s["end"], s["kind"]))
    ordered = F.transform(F.array_sort(by_start), lambda s: F.struct(s["kind"].alias("kind"), s["order"].alias("order"), s["start"].alias("start"), s["end"].alias("end")))
    return F.coalesce(ordered, none)


def _long_enough(spans: Column, least: int) -> Column:
    return F.filter(spans, lambda s: F.length(s["part"]) >= least)


def _labelled(spans: Column, kind: str, number: int) -> Column:
    return F.transform(
        spans, lambda s: F.struct(F.lit(kind).alias("kind"), F.lit(number).alias("order"), s["start"].alias("start"), s["end"].alias("end"))
    )


def _any_match(value: Column, patterns: tuple[str, ...]) -> Column:
    found = F.lit(False)
    for regex in patterns:
        found = found | value.rlike(regex)
    return found


def mask_secrets(text: Column, spans: Column, mask: str = "<SECRET>") -> Column:
    """The text with ``mask`` in place of every span; spans that overlap or touch become one. Null stays null."""

    def masked(own: Column) -> Column:
        # For each span the end of what is masked before it, and its own start; the last one is the end of the text.
        reach = _scan(own, F.lit(0), lambda before, s: F.greatest(before, s["end"]))
        befores = F.concat(F.array(F.lit(0)), reach)
        starts = F.concat(F.transform(own, lambda s: s["start"]), F.array(F.length(text)))
        gaps = F.zip_with(befores, starts, lambda low, high: F.struct(low.alias("low"), high.alias("high")))
        ends = F.size(own)  # the text goes on before the first mask and after the last, if only with nothing
        return _let(F.transform(gaps, lambda gap, i: F.struct(gap["low"].alias("low"), gap["high"].alias("high"), ((gap["high"] > gap["low"]) | (i == 0) | (i == ends)).alias("open"))), kept_text)

    def kept_text(gaps: Column) -> Column:
        """The text between the masks, cut out block by block, since each cut counts characters from the start."""

        def cut(i: Column) -> Column:
            part = F.slice(gaps, i, BLOCK)
            low = F.element_at(part, 1)["low"]
            stretch = F.struct(part.alias("part"), low.alias("low"), F.substring(text, low + 1, F.element_at(part, -1)["high"] - low).alias("text"))
            return _let(stretch, pieces)

        def pieces(block: Column) -> Column:
            open_gaps = F.filter(block["part"], lambda gap: gap["open"])
            return F.transform(open_gaps, lambda gap: F.substring(block["text"], gap["low"] - block["low"] + 1, F.greatest(gap["high"] - gap["low"], F.lit(0))))

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.size(gaps), F.lit(BLOCK)), cut)), mask)

    return F.when(F.size(spans) > 0, _let(spans, masked)).otherwise(text)


def find_secrets(docs: DataFrame, column: str = "secrets") -> DataFrame:
    """``docs`` (with a column ``text``) with the secrets of each text in ``column``, which replaces one of that name."""
    return docs.withColumn(column, secret_spans(F.col("text")))
