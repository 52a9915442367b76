"""Near-duplicate documents by weighted MinHash over word shingles.

A text is the multiset of its five-word shingles.  Its signature holds, for
each register, the first arrival of Poisson processes that run over the
weight of every shingle, so two texts agree in a register with the
probability of their weighted Jaccard similarity.  The processes are split
into strips that double in weight: a shingle that occurs c times takes part in
the strips up to c.  Texts that agree in all registers of a band are compared
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from intakeflow.llm.storage import store
from intakeflow.llm.words import mix, owners, slices, word_hashes
from intakeflow.operators.components import connected_components

SHINGLE_WORDS = 5
BANDS = 32
ROWS = 8
REGISTERS = BANDS * ROWS


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: number of the text, 52-bit hash and count, in this order.

    A text of fewer than five words is one shingle; a text without words has none.
    """
    words, bounds = word_hashes(texts)
    text = owners(bounds)
    n = len(words)
    gram = np.zeros(n, np.uint64)
    left = bounds[1:][text] - np.arange(n)  # words from here to the end of the text
    for k in range(min(SHINGLE_WORDS, n)):
        gram[: n - k] = np.where(left[: n - k] > k, gram[: n - k] * np.uint64(0x100000001B3) + words[k:], gram[: n - k])
    keep = (left >= SHINGLE_WORDS) | (np.arange(n) == bounds[:-1][text])
    keys = np.sort((text[keep].astype(np.uint64) << np.uint64(52)) | (mix(gram[keep]) >> np.uint64(12)))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    return (keys[first] >> np.uint64(52)).astype(np.int64), keys[first] & np.uint64((1 << 52) - 1), counts


def _unit(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def _arrivals(text: np.ndarray, gram: np.ndarray, count: np.ndarray, until: np.ndarray, texts: int) -> np.ndarray:
    """The first arrival of each register of each text up to time ``until[text]``; infinite where there is none."""
    registers = np.full(texts * REGISTERS, np.inf)
    low, high = 0, 1  # the strip of weights from low to high
    while len(text):
        state = mix(gram * np.uint64(0xD1342543DE82EF95) + np.uint64(high))
        time, owner, weight = np.zeros(len(text)), text, count
        while len(state):
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(_unit(state)) / (REGISTERS * (high - low))
            go = time < until[owner]
            state, time, owner, weight = state[go], time[go], owner[go], weight[go]
            place = mix(state ^ np.uint64(0x5851F42D4C957F2D))
            inside = low + _unit(place) * (high - low) < weight
            np.minimum.at(registers, owner[inside] * REGISTERS + (place[inside] % np.uint64(REGISTERS)).astype(np.int64), time[inside])
        more = count > high
        text, gram, count = text[more], gram[more], count[more]
        low, high = high, high * 2
    return registers.reshape(texts, REGISTERS)


def signatures(text: np.ndarray, gram: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """The weighted MinHash signature of each text, one row of registers per text; infinite for a text without shingles."""
    total = np.bincount(text, count, texts)
    until = np.where(total > 0, (np.log(REGISTERS) + 2.5) / np.maximum(total, 1), 0)
    out = _arrivals(text, gram, count, until, texts)
    while (short := (total > 0) & np.isinf(out).any(axis=1)).any():  # run the clock on where a register is still empty
        until = until * 2
        number = np.cumsum(short) - 1
        own = short[text]
        out[short] = _arrivals(number[text[own]], gram[own], count[own], until[short], int(short.sum()))
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document: a digest of its shingle multiset and one hash per band of its signature; null without words."""
    odd = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        done = 0
        for texts in slices(batch.column("text")):
            text, gram, count = shingles(texts)
            n = len(texts)
            empty = np.bincount(text, minlength=n) == 0
            marked = mix(gram * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64))
            at = np.searchsorted(text, np.arange(n))
            digests = []
            for salt in (0, 1):
                sums = np.r_[np.uint64(0), np.cumsum(mix(marked + np.uint64(salt)))]
                digests.append((sums[np.r_[at[1:], len(text)]] - sums[at]).view(np.int64))
            bits = signatures(text, gram, count, n).view(np.uint64).reshape(n, BANDS, ROWS)
            bands = mix((bits * odd).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(bands.ravel()))
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").slice(done, n),
                    "digest_a": pa.array(digests[0], mask=empty),
                    "digest_b": pa.array(digests[1], mask=empty),
                    "bands": lists,
                }
            )
            done += n


@F.arrow_udf(ArrayType(IntegerType()))
def _multiset(texts: pa.Array) -> pa.Array:
    """The shingles of each text as 32-bit numbers; the k-th occurrence of a shingle has a number of its own."""
    values, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in slices(texts):
        text, gram, count = shingles(part)
        occurrence = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        marked = mix(np.repeat(gram, count) * np.uint64(0x9E3779B97F4A7C15) + occurrence.astype(np.uint64))
        values.append(marked.astype(np.uint32).view(np.int32))
        sizes.append(np.bincount(text, count, len(part)).astype(np.int64))
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(values))


def overlap(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two texts given as arrays of marked shingles."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _merge(members: DataFrame, merged: DataFrame) -> DataFrame:
    """``members`` with the new component of each old one in ``merged``."""
    return members.join(merged, "own", "left").withColumn("own", F.coalesce("_merged", "own")).drop("_merged")


def _similar_to_rest(members: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """All similar pairs of different components in which one document is outside the largest component of a bucket.

    Texts that are similar share one of their rarest shingles: of all but a
    share ``similarity`` of the longer text's, and of yet fewer of the shorter
    text's.  So only texts with such a shingle in common are compared, and a
    text with enough shingles of its own is compared with none.  Where the
    first shingle that two texts share stands also limits how many more they
    can share; pairs that cannot be similar for that reason are left out.
    """
    sizes = members.groupBy("bucket", "own").agg(F.count("*").alias("size")).groupBy("bucket").agg(F.max_by("own", "size").alias("largest"))
    outside = F.max(F.col("own") != F.col("largest")).alias("outside")
    docs = store(members.join(sizes, "bucket").groupBy("doc", "own").agg(outside), "rest")
    shown = grams.join(docs, "doc").select("doc", "own", "outside", F.size("grams").alias("size"), F.explode("grams").alias("gram"))
    often = shown.groupBy("gram").agg(F.count("*").alias("often"))
    ranked = shown.join(often, "gram").groupBy("doc", "own", "outside", "size").agg(F.array_sort(F.collect_list(F.struct("often", "gram"))).alias("grams"))
    ranked = store(ranked.select("doc", "own", "outside", "size", "grams.gram"), "rare")

    def rarest(share: float) -> Column:
        return F.posexplode(F.slice("gram", F.lit(1), F.col("size") - F.ceil(F.col("size") * share - 1e-6).cast("int") + 1))

    longer = ranked.select("doc", "own", "outside", "size", rarest(similarity).alias("place", "gram"))
    others = [F.col(c).alias(f"other_{c}") for c in ("doc", "own", "outside", "size")]
    shorter = ranked.select(*others, rarest(2 * similarity / (1 + similarity)).alias("other_place", "gram"))
    in_order = F.struct("other_size", "other_doc") < F.struct(F.col("size").alias("other_size"), F.col("doc").alias("other_doc"))
    near_size = F.col("other_size") >= F.col("size") * similarity - 1e-6
    most_common = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    can_be_similar = near_size & (most_common >= (F.col("size") + F.col("other_size")) * (similarity / (1 + similarity)) - 1e-6)
    met = longer.join(shorter, "gram").where(in_order & can_be_similar & (F.col("own") != F.col("other_own")) & (F.col("outside") | F.col("other_outside")))
    return _similar(met.select("doc", "own", F.col("other_doc").alias("hub"), F.col("other_own").alias("hub_own")).distinct(), grams, similarity)


def _similar(pairs: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """Links between the components of the pairs (``doc``, ``hub``) that are similar."""
    of_hub = grams.select(F.col("doc").alias("hub"), F.col("grams").alias("hub_grams"))
    similar = pairs.join(grams, "doc").join(of_hub, "hub").where(overlap(F.col("grams"), F.col("hub_grams")) >= similarity)
    return similar.select(F.col("own").alias("a"), F.col("hub_own").alias("b")).distinct()


def _components(members: DataFrame, grams: DataFrame, similarity: float) -> DataFrame:
    """The component of every document of ``members`` (``bucket``, ``doc``): columns ``node`` and ``component``.

    Documents are linked when they share a bucket and are similar.  The first
    pass compares every bucket's smallest document with the others, which joins
    most copies of a text; the second does so with one drawn at random.
    After each pass, only links between components count, and only buckets that
    hold several go on.  What is still apart then is compared by its rarest
    shingles, so no link between components is missed and a large group is
    never compared pair by pair.
    """
    found = members.select("doc").distinct().withColumn("own", F.col("doc"))
    members = members.withColumn("own", F.col("doc"))
    for pivot in (F.min("doc"), F.min_by("doc", F.xxhash64("doc")), None):
        several = members.groupBy("bucket").agg((F.min("own") != F.max("own")).alias("apart"), (F.min("doc") if pivot is None else pivot).alias("pivot"))
        members = store(members.join(several.where("apart"), "bucket").select("bucket", "doc", "own", "pivot"), "buckets")
        if members.isEmpty():
            break
        if pivot is None:
            links = _similar_to_rest(members, grams, similarity)
        else:
            hubs = members.where("doc = pivot").select("bucket", F.col("doc").alias("hub"), F.col("own").alias("hub_own"))
            pairs = members.join(hubs, "bucket").where("own <> hub_own").select("doc", "own", "hub", "hub_own").distinct()
            links = _similar(pairs, grams, similarity)
        links = store(links, "links")
        if not links.isEmpty():
            merged = connected_components(links).withColumnsRenamed({"node": "own", "component": "_merged"})
            members, found = _merge(members, merged), store(_merge(found, merged), "components")
        members = members.select("bucket", "doc", "own")
    return found.select(F.col("doc").alias("node"), F.col("own").alias("component"))


def near_duplicate_groups(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group documents whose texts are near copies: one row per row of ``docs`` with ``doc_id``, ``group_id`` and ``copy_of``.

    ``docs`` has columns ``doc_id`` and ``text``; others are ignored.  Two
    documents are linked when the weighted Jaccard similarity of their
    five-word shingles is at least ``similarity``; groups are the connected
    documents, named by their smallest doc_id.  ``copy_of`` is the smallest
    doc_id with the same words in the same numbers.  A text without words
    (null, empty, punctuation only) is a group of its own, and so is a row
    without doc_id, whose group is null.  Rows that repeat a doc_id share its
    group.
    """
    described = store(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, digest_a long, digest_b long, bands array<long>"), "signatures")
    with_words = described.where("doc_id is not null and digest_a is not null")
    classes = store(with_words.groupBy("digest_a", "digest_b").agg(F.min("doc_id").alias("copy_of")), "classes")
    chosen = with_words.join(classes.select(F.col("copy_of").alias("doc_id")), "doc_id", "left_semi")
    hashed = chosen.select(F.col("doc_id").alias("doc"), F.explode("bands").alias("bucket")).distinct()
    shared = hashed.groupBy("bucket").agg(F.min("doc").alias("x"), F.max("doc").alias("y")).where("x <> y").select("bucket")
    members = store(hashed.join(shared, "bucket"), "buckets")
    candidates = members.select(F.col("doc").alias("doc_id")).distinct()
    texts = docs.where("doc_id is not null").select("doc_id", "text").join(candidates, "doc_id", "left_semi")
    grams = store(texts.select(F.col("doc_id").alias("doc"), _multiset("text").alias("grams")), "grams")
    groups = _components(members, grams, similarity)
    out = described.join(classes, ["digest_a", "digest_b"], "left")
    out = out.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("copy_of", "doc_id")).alias("copy_of"))
    joined = out.join(groups, F.col("copy_of") == F.col("node"), "left")
    return joined.select("doc_id", F.coalesce("component", "copy_of").alias("group_id"), "copy_of")


def keep_one_of_each_group(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the near copies of a document with a smaller doc_id; rows without doc_id stay."""
    extra = near_duplicate_groups(docs, similarity).where("doc_id <> group_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
