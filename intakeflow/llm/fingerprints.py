"""Fingerprints that tell which paragraphs two versions of a text do not share.

A fingerprint is an invertible Bloom lookup sketch: the digest of every
paragraph goes, by exclusive or, into one cell of each of three tables.  In the
exclusive or of two fingerprints the paragraphs of both versions cancel, and
the others can be read off cell by cell.  When too many differ for the cells
that there are, the digests are spread over several sketches, and those of a
sketch that fails over more, until all are read.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TABLE_CELLS = 16  # of each of the three tables
CELLS = 3 * TABLE_CELLS
PARITY_WORDS = 16  # words of 64 bits that hold, for each of their bits, whether an odd number of digests fell on it
CHECK_BITS = 24  # below the 40 bits of a digest and derived from them; a cell that passes the check holds one digest
ROUNDS = 14
PER_SKETCH = 28  # differing digests that one sketch is given at most, on average, when they are spread
KEY_BITS = 64 - CHECK_BITS
PARITY_FULL = 0.4  # share of odd parity bits from which their number tells too little


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, which end at line breaks and sentence ends.

    Letter case and outer spaces do not count.  Null and empty texts have none.
    """
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^.!?\r\n]+[.!?]*"), F.lit(0))
    high = F.transform(found, lambda p: F.shiftleft(F.xxhash64(F.trim(p)), CHECK_BITS))
    return F.array_distinct(F.transform(high, lambda k: k.bitwiseOR(_check(k))))


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _check(key: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(key, CHECK_BITS)).bitwiseAND(_long((1 << CHECK_BITS) - 1))


def _slot(key: Column, table: int) -> Column:
    """The cell of one table that a digest belongs to."""
    return F.shiftright(key, CHECK_BITS + 4 * table).bitwiseAND(_long(TABLE_CELLS - 1))


def _xor_where(keys: Column, start: Column, chosen: Callable[[Column], Column]) -> Column:
    return F.aggregate(keys, start, lambda sum_, k: F.when(chosen(k), sum_.bitwiseXOR(k)).otherwise(sum_))


def _cells(keys: Column) -> Column:
    slots = F.array(*[_long(c) for c in range(TABLE_CELLS)])
    zero = _long(0)
    return F.concat(*[_table(keys, slots, zero, table) for table in range(3)])


def _table(keys: Column, slots: Column, zero: Column, table: int) -> Column:
    return F.transform(slots, lambda c: _xor_where(keys, zero, lambda k: _slot(k, table) == c))


def _parity(keys: Column) -> Column:
    """The parity of the number of digests on each of 1024 bits, from which the number of differing digests can be estimated."""

    def word(w: Column) -> Column:
        return F.aggregate(
            keys,
            F.lit(0).cast("long"),
            lambda sum_, k: F.when(
                F.shiftright(k, 36).bitwiseAND(F.lit(PARITY_WORDS - 1)) == w,
                sum_.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(k, 40).bitwiseAND(F.lit(63)).cast("int"))),
            ).otherwise(sum_),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(PARITY_WORDS - 1)), word)


def fingerprint(digests: Column) -> Column:
    """The fingerprint of a set of paragraph digests as an array of long: the cells, then the parity words."""
    return F.concat(_cells(digests), _parity(digests))


def fingerprint_text(value: Column) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.array_join(F.transform(value, lambda c: F.lpad(F.hex(c), 16, "0")), "")


def _peel(cells: Column) -> Column:
    """Read single digests out of the cells until none is left: a struct of the remaining ``cells`` and the ``found`` digests."""

    def alone(cell: Column) -> Column:
        return (cell != _long(0)) & (_check(cell) == cell.bitwiseAND(_long((1 << CHECK_BITS) - 1)))

    def without(cells: Column, single: Column) -> Column:
        return F.zip_with(cells, _cells(single), lambda a, b: a.bitwiseXOR(b))

    def look(state: Column, _: Column) -> Column:
        single = F.when(state["more"], F.array_distinct(F.filter(state["cells"], alone))).otherwise(F.array().cast("array<bigint>"))
        return F.struct(state["cells"].alias("cells"), state["found"].alias("found"), single.alias("single"))

    def take(state: Column) -> Column:
        some = F.size(state["single"]) > 0
        return F.struct(
            F.when(some, without(state["cells"], state["single"])).otherwise(state["cells"]).alias("cells"),
            F.when(some, F.concat(state["found"], state["single"])).otherwise(state["found"]).alias("found"),
            some.alias("more"),
        )

    def both(state: Column, i: Column) -> Column:
        return _let(look(state, i), take)

    start = F.struct(cells.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("more"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, both)


def _halves(keys: Column, bit: Column) -> Column:
    """The digests without and with one of their bits, counted from the highest."""

    def half(value: int) -> Column:
        return F.filter(keys, lambda k: F.call_function("shiftrightunsigned", k, F.lit(63) - bit).bitwiseAND(_long(1)) == _long(value))

    return F.array(half(0), half(1))


def _failed(peeled: Column) -> Column:
    return F.exists(peeled["cells"], lambda c: c != _long(0))


def _peel_parts(keys: Column, levels: Column) -> Column:
    """The digests that are in ``keys`` an odd number of times, read from 2^``levels`` sketches or as many more as it takes.

    The digests of a sketch that fails are halved by their next bit, the others
    are done.  After all bits a sketch holds a single digest and can't fail.
    """

    def halved(parts: Column, bit: Column) -> Column:
        return F.flatten(F.transform(parts, lambda part: _halves(part, bit)))

    def attempt(part: Column) -> Column:
        return _let(_peel(_cells(part)), lambda p: _let(_failed(p), lambda bad: F.struct(F.when(bad, part).alias("left"), F.when(~bad, p["found"]).alias("found"))))

    def collect(state: Column, tried: Column, bit: Column) -> Column:
        left = F.filter(F.transform(tried, lambda t: t["left"]), lambda part: part.isNotNull())
        found = F.flatten(F.filter(F.transform(tried, lambda t: t["found"]), lambda f: f.isNotNull()))
        return F.struct(halved(left, bit).alias("parts"), F.concat(state["found"], found).alias("found"))

    def further(state: Column, bit: Column) -> Column:
        return F.when(F.size(state["parts"]) > 0, _let(F.transform(state["parts"], attempt), lambda tried: collect(state, tried, bit))).otherwise(state)

    dealt = F.aggregate(F.slice(F.sequence(F.lit(0), F.lit(KEY_BITS - 1)), F.lit(1), levels), F.array(keys), halved)
    start = F.struct(dealt.alias("parts"), F.array().cast("array<bigint>").alias("found"))
    return F.aggregate(F.sequence(levels, F.lit(KEY_BITS)), start, further)["found"]


def compare_versions(pairs: DataFrame, name: str, print_a: str, print_b: str, digests_a: str, digests_b: str) -> DataFrame:
    """Add ``name``: a struct of the ``differing`` digests of two versions and their ``likeness`` from 0 to 1.

    The columns named hold the fingerprints and digests of the two versions.
    Digests that only one version has are read from the difference of the
    fingerprints.  If that fails, both sets of digests are spread over as many
    sketches as their parity says are needed, or as their number says where
    too many differ for the parity to tell.  Sketches that fail are split until
    every digest is read.  ``likeness`` is the share of paragraphs that the
    versions have in common.  Two texts without paragraphs are alike.
    """
    difference = F.zip_with(print_a, print_b, lambda a, b: a.bitwiseXOR(b))
    odd = F.aggregate(F.slice("_difference", CELLS + 1, PARITY_WORDS), F.lit(0), lambda n, w: n + F.bit_count(w))
    bits = PARITY_WORDS * 64
    total = F.size(digests_a) + F.size(digests_b)
    estimate = F.when(odd < PARITY_FULL * bits, F.least(-bits / 2 * F.log(1 - 2 * odd / bits), total)).otherwise(total)
    levels = F.greatest(F.lit(1), F.least(F.lit(KEY_BITS), F.ceil(F.log2(F.greatest(estimate, F.lit(1)) / PER_SKETCH)))).cast("int")
    out = pairs.withColumn("_difference", difference).withColumn("_peeled", _peel(F.slice("_difference", 1, CELLS)))
    out = out.withColumn("_levels", F.when(_failed(F.col("_peeled")), levels))
    parts = _peel_parts(F.concat(digests_a, digests_b), F.col("_levels"))
    out = out.withColumn("_found", F.when(F.col("_levels").isNull(), F.col("_peeled.found")).otherwise(parts))
    likeness = F.when(total > 0, 1 - F.size("_found") / total).otherwise(F.lit(1.0))
    out = out.withColumn(name, F.struct(F.col("_found").alias("differing"), likeness.alias("likeness")))
    return out.drop("_difference", "_peeled", "_levels", "_found")


def with_next(docs: DataFrame, columns: list[str], rows_per_group: int = 500) -> DataFrame:
    """Add to each row the ``columns`` of the row with the next larger ``doc_id``, prefixed ``next_``; the last gets the first's.

    Rows are dealt by ranges of doc_id.  The first row of each range is also
    sent to the range before it, so no range needs another.  There are at most
    65,536 ranges, so their first ids fit into a broadcast.  Rows without
    doc_id come before all others; of rows that repeat a doc_id any may be first.
    """
    low, high, rows = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    if low is None:
        return docs.withColumns({f"next_{c}": F.col(c) for c in columns})
    ranges = max(1, min(1 << 16, rows // rows_per_group))
    place = F.coalesce(F.least(F.floor((F.col("doc_id").cast("double") - float(low)) / (float(high) - float(low) + 1) * ranges), F.lit(ranges - 1)), F.lit(0))
    dealt = docs.withColumns({"_range": place.cast("int"), "_ahead": F.lit(False)})
    everything = Window.orderBy("_range")
    firsts = dealt.where("doc_id is not null").groupBy("_range").agg(F.min("doc_id").alias("doc_id"))
    last = F.last("_range").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    firsts = firsts.select("doc_id", F.coalesce(F.lag("_range").over(everything), last).alias("_range"))
    ahead = docs.join(F.broadcast(firsts), "doc_id").withColumn("_ahead", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_ahead", F.col("doc_id").asc_nulls_first())
    rows = dealt.unionByName(ahead)
    following = rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where("not _ahead").drop("_range", "_ahead")
