"""A trie of conversations, which shows the openings that they share.

Every turn is reduced to a digest, and every beginning of a conversation to a
key made of the digests of its turns.  The trie is a z-fast trie: only the
places where conversations part or end are nodes, and each is filed under the
key of one depth on the edge that leads to it, the depth divisible by the
largest power of two.  That lets a conversation find where it leaves the trie
by a binary search over its depths.  New conversations are inserted in
batches: only what lies below their exits, and the edges that these cut, is
worked out anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.storage import store
from intakeflow.operators.running import ADD, LATEST, XOR, running

WORD = r"[^\x20\x09-\x0D]+"
FIRST_BATCH = 8  # one conversation in so many founds the trie
LONGEST_RUN = 1 << 16


def turn_digests(conversations: DataFrame) -> DataFrame:
    """Number the turns of every conversation from 1 and reduce each to a digest: ``conv_id``, ``turn``, ``digest``, ``words``.

    Turns are ordered by ``turn``, null first, and equal numbers by role and
    text.  A null role or text counts as empty, a repeated row is a turn of
    its own, and turns without a conv_id are left out.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    filled = conversations.select("conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")])
    digest = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"))
    # Partitions follow each other in this order, and so do the numbers of their rows.
    sorted_rows = filled.repartitionByRange(*order).sortWithinPartitions(*order)
    words = F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")
    narrow = store(sorted_rows.select("conv_id", F.monotonically_increasing_id().alias("_row"), digest.alias("digest"), words), "turns")
    return running(narrow, ["conv_id"], "_row", {"turn": (F.lit(1), ADD)}).select("conv_id", "turn", "digest", "words")


def _key(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


ROOT = "named_struct('a', 0L, 'b', 0L)"


def conversation_paths(turns: DataFrame) -> DataFrame:
    """The key of every beginning of every conversation, of that without its last turn, and the words up to there."""
    own = turns.select(
        "conv_id",
        F.col("turn").alias("depth"),
        "words",
        F.xxhash64("turn", "digest.a").alias("own_a"),
        F.xxhash64("turn", "digest.b").alias("own_b"),
    )
    totals = {"a": (F.col("own_a"), XOR), "b": (F.col("own_b"), XOR), "total": (F.col("words"), ADD)}
    rows = running(own, ["conv_id"], "depth", totals)
    before = _key(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b")))
    return rows.select("conv_id", "depth", _key(F.col("a"), F.col("b")).alias("key"), before.alias("before"), "words", "total")


def fattest(low: str, high: str) -> Column:
    """The number above ``low`` and up to ``high`` that is divisible by the largest power of two."""
    return F.expr(f"shiftleft(-1L, length(bin({low} ^ {high})) - 1) & {high}")


def exit_depths(trie: DataFrame, ends: DataFrame, paths: DataFrame) -> DataFrame:
    """The depth of the last node that each conversation passes through: ``conv_id`` and ``exit``.

    Each step of the search halves the depths that are left.  A handle found
    leads to the node it belongs to; whether the conversation follows that
    node's edge to its end is settled last.
    """
    nothing = F.lit(None).cast("struct<depth:bigint,key:struct<a:bigint,b:bigint>,above:bigint>")
    searching = ends.select("conv_id", F.lit(0).cast("long").alias("low"), F.col("depth").alias("high"), nothing.alias("node"))
    handles = trie.select(F.col("handle").alias("key"), F.struct("depth", "key", F.col("above.depth").alias("above")).alias("found"))
    steps = paths.select("conv_id", F.col("depth").alias("probe"), "key")
    settled = searching.where("low >= high").select("conv_id", "node")
    while not searching.isEmpty():
        probed = searching.withColumn("probe", fattest("low", "high")).join(steps, ["conv_id", "probe"]).join(handles, "key", "left")
        hit = F.col("found").isNotNull()
        stepped = store(
            probed.select(
                "conv_id",
                F.when(hit, F.col("found.depth")).otherwise(F.col("low")).alias("low"),
                F.when(hit, F.col("high")).otherwise(F.col("probe") - 1).alias("high"),
                F.coalesce("found", "node").alias("node"),
            ),
            "search",
        )
        settled = settled.union(stepped.where("low >= high").select("conv_id", "node"))
        searching = stepped.where("low < high")
    reached = steps.select("conv_id", F.col("probe").alias("depth"), F.col("key").alias("reached"))
    last = settled.withColumn("depth", F.col("node.depth")).join(reached, ["conv_id", "depth"], "left")
    whole = F.col("reached") == F.col("node.key")
    return last.select("conv_id", F.when(whole, F.col("depth")).otherwise(F.coalesce("node.above", F.lit(0).cast("long"))).alias("exit"))


def edge_turns(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """A row for every turn on the edge that leads to each node, with the columns of ``paths`` for it.

    ``nodes`` has ``line``, a conversation through the node, ``depth`` and ``above``.
    """
    runs = F.expr(f"sequence(above.depth + 1, depth, {LONGEST_RUN}L)")
    stretches = nodes.withColumn("_from", F.explode(runs))
    turns = stretches.withColumn("_turn", F.explode(F.expr(f"sequence(_from, least(_from + {LONGEST_RUN - 1}L, depth))")))
    found = paths.select(F.col("conv_id").alias("line"), F.col("depth").alias("_turn"), F.struct("key", "before", "words", "total").alias("at"))
    return turns.drop("_from").join(found, ["line", "_turn"]).withColumnRenamed("_turn", "turn")


def insert(trie: DataFrame | None, ends: DataFrame, paths: DataFrame) -> DataFrame:
    """The trie with more conversations in it.

    ``ends`` has ``conv_id`` and ``depth`` (at least 1) of those to insert, and
    ``paths`` the rows of :func:`conversation_paths` for them and for those
    that were inserted before.  Each row of the trie is a node: its ``key`` and
    ``depth``, a conversation through it (``line``), the node ``above`` it
    (depth, key, words up to there, and the first key of the edge between), the
    words up to itself (``total``), and its ``handle``.
    """
    fresh = paths.join(ends.select("conv_id", F.col("depth").alias("length")), "conv_id")
    fresh = fresh.withColumn("edge", F.lit(0).cast("long"))
    if trie is None:
        below = fresh.withColumn("exit", F.lit(0).cast("long"))
    else:
        below = fresh.join(exit_depths(trie, ends, paths), "conv_id").where(F.col("depth") > F.col("exit"))
    columns = ["conv_id", "edge", "depth", "key", "before", "total", "words", "length", "exit"]
    below = store(below.select(*columns), "below")
    if trie is not None:
        leaving = below.where(F.col("depth") == F.col("exit") + 1).select(F.col("key").alias("_first")).distinct()
        cut = edge_turns(trie.join(leaving, F.col("above.first") == F.col("_first"), "left_semi").select("line", "depth", "above"), paths)
        again = cut.select(
            F.col("line").alias("conv_id"), F.col("depth").alias("edge"), F.col("turn").alias("depth"), "at.key", "at.before", "at.total", "at.words",
            F.col("depth").alias("length"), F.col("above.depth").alias("exit"),
        )
        below = store(below.union(again.select(*columns)), "below")
    parting = below.groupBy("before").agg((F.min("key") != F.max("key")).alias("parts")).where("parts").select(F.col("before").alias("node"))
    nodes = store(parting.union(below.where("depth = length").select("key")).distinct(), "nodes")
    from_node = below.join(nodes.select(F.col("node").alias("before"), F.lit(True).alias("_node")), "before", "left")
    above = F.struct(
        (F.col("depth") - 1).alias("depth"), F.col("before").alias("key"), (F.col("total") - F.col("words")).alias("total"), F.col("key").alias("first")
    )
    starts = F.coalesce("_node", F.lit(False)) | (F.col("depth") == F.col("exit") + 1)
    placed = running(from_node, ["conv_id", "edge"], "depth", {"above": (F.when(starts, above), LATEST)})
    made = placed.join(nodes.withColumnRenamed("node", "key"), "key").groupBy("key").agg(
        F.min("depth").alias("depth"), F.min("conv_id").alias("line"), F.min("above").alias("above"), F.min("total").alias("total")
    )
    handles = paths.select(F.col("conv_id").alias("line"), F.col("depth").alias("_fat"), F.col("key").alias("handle"))
    made = made.withColumn("_fat", fattest("above.depth", "depth")).join(handles, ["line", "_fat"]).drop("_fat")
    made = store(made.select("key", "depth", "line", "above", "total", "handle"), "trie")
    return made if trie is None else store(trie.join(made, "key", "left_anti").unionByName(made), "trie")


def _subtree_totals(nodes: DataFrame, sums: list[str]) -> DataFrame:
    """Add up the columns ``sums``, and take the least ``conv_id``, over each node and all below it.

    ``nodes`` has ``key`` and the key of the node ``up``, null at the root.
    After each pass a node holds the totals of twice as many levels.
    """
    while not nodes.where(F.col("up").isNotNull()).isEmpty():
        given = nodes.where(F.col("up").isNotNull()).groupBy(F.col("up").alias("key"))
        given = given.agg(F.min("conv_id").alias("_least"), *[F.sum(name).alias(f"_{name}") for name in sums])
        higher = nodes.where(F.col("up").isNotNull()).select(F.col("key").alias("up"), F.col("up").alias("_higher"))
        added = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
        joined = nodes.join(given, "key", "left").join(higher, "up", "left")
        joined = joined.withColumns({**added, "conv_id": F.least("conv_id", "_least"), "up": F.col("_higher")})
        nodes = store(joined.select("key", "up", "conv_id", *sums), "subtrees")
    return nodes


def _id_digests(members: DataFrame) -> DataFrame:
    """The SHA-256 of the ids of each ``key`` as decimals, ascending and joined by commas.

    A task reads its ids in order and keeps one unfinished hash, however many ids a key has.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done: list[tuple[int, int, str]] = []
            a, b, ids = (batch.column(i).to_pylist() for i in range(3))
            for own, name in zip(zip(a, b), ids):
                if own == key:
                    state.update(b",%d" % name)
                    continue
                if state:
                    done.append((*key, state.hexdigest()))
                key, state = own, hashlib.sha256(b"%d" % name)
            yield pa.RecordBatch.from_pylist([dict(zip("abh", row)) for row in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip("abh", (*key, state.hexdigest())))], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("h", pa.string())])
    ids = members.select("key.a", "key.b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return ids.mapInArrow(digest, "a long, b long, h string").select(_key(F.col("a"), F.col("b")).alias("key"), F.col("h").alias("ends_sha256"))


def shared_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every opening that a conversation has, as a node of the trie of all conversations, from the empty one down.

    ``turns`` has the columns of :func:`turn_digests`, numbered from 1 without
    gaps, and ``conversations`` the ``conv_id`` of all, with turns or without.
    Returns for each node its smallest conversation (``conv_id``), ``depth``,
    the smallest conversation of the node above (``parent_conv_id``), how many
    conversations begin so (``n_convs``), its children and the childless nodes
    at or below it (``n_children``, ``n_leaves``), the words that need not be
    processed again from here down when each node is processed once
    (``saved_tokens``), and a digest of the conversations that end here
    (``ends_sha256``).  Equal conversations are inserted once and counted as
    often as they occur.  Without any conversation the result is empty.
    """
    paths = store(conversation_paths(turns), "paths")
    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "key", "total")).alias("last"))
    members = conversations.select("conv_id").where(F.col("conv_id").isNotNull()).distinct().join(last, "conv_id", "left")
    zero = F.lit(0).cast("long")
    members = store(
        members.select("conv_id", F.coalesce("last.key", F.expr(ROOT)).alias("key"), F.coalesce("last.depth", zero).alias("depth"), F.coalesce("last.total", zero).alias("total")),
        "members",
    )
    ends = store(members.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("total").alias("total")), "ends")
    distinct = ends.where("depth > 0").select("conv_id", "depth")
    lines = store(paths.join(distinct.select("conv_id"), "conv_id", "left_semi"), "lines")
    founding = F.pmod(F.xxhash64("conv_id"), F.lit(FIRST_BATCH)) == 0
    trie = insert(insert(None, distinct.where(founding), lines), distinct.where(~founding), lines)

    root = members.limit(1).select(F.expr(ROOT).alias("key"), zero.alias("depth"), F.lit(None).cast(trie.schema["above"].dataType).alias("above"), zero.alias("total"), zero.alias("line"))
    nodes = trie.select("key", "depth", "above", "total", "line").unionByName(root)
    children = trie.groupBy(F.col("above.key").alias("key")).agg(F.count("*").alias("n_children"))
    ending = ends.select("key", "conv_id", "n_convs", (F.col("n_convs") * F.col("total")).alias("read"))
    known = nodes.join(children, "key", "left").join(ending, "key", "left").fillna(0, ["n_children", "n_convs", "read"])
    known = store(known.withColumn("edge_words", F.col("total") - F.coalesce("above.total", zero)), "nodes")
    leaf = (F.col("n_children") == 0).cast("long").alias("n_leaves")
    sums = _subtree_totals(known.select("key", F.col("above.key").alias("up"), "conv_id", "n_convs", "read", "edge_words", leaf), ["n_convs", "read", "edge_words", "n_leaves"])
    higher = sums.select(F.col("key").alias("_up"), F.col("conv_id").alias("above_conv_id"))
    told = known.select("key", "depth", "above", "line", "n_children").join(sums.drop("up"), "key")
    told = store(told.join(higher, F.col("above.key") == F.col("_up"), "left").join(_id_digests(members), "key", "left"), "told")

    # What the conversations read below a point, less what its nodes hold once, need not be read again.
    spare = F.col("read") - F.col("edge_words") - F.coalesce("above.total", zero)
    inner = F.col("turn") < F.col("depth")
    rows = edge_turns(told.where("depth > 0"), lines).select(
        "conv_id",
        F.col("turn").alias("depth"),
        F.when(F.col("turn") == F.col("above.depth") + 1, F.col("above_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.when(inner, 1).otherwise(F.col("n_children")).alias("n_children"),
        "n_leaves",
        (spare - (F.col("n_convs") - 1) * (F.col("at.total") - F.col("at.words"))).alias("saved_tokens"),
        F.when(~inner, F.col("ends_sha256")).alias("ends_sha256"),
    )
    top = told.where("depth = 0").select("conv_id", "depth", F.lit(None).cast("long"), "n_convs", "n_children", "n_leaves", spare, "ends_sha256")
    return rows.union(top).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
