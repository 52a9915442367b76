"""Shared openings against brute force, the laws of sharding, and whitening against a dense eigensolver; rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from intakeflow.llm import prefix_trie, queries, sharding, whitening
from intakeflow.sources.tables import table_path


def _openings(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The nodes of a plain trie."""
    members, children = defaultdict(list), defaultdict(set)
    for name, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(name)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
        ends = ",".join(str(m) for m in sorted(members[node]) if len(conversations[m]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        counts = (len(members[node]), len(children[node]), leaves[node], saved[node])
        rows.add((min(members[node]), len(node), parent, *counts, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_openings_equal_those_of_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "LONGEST_RUN", 4)
    rng = np.random.default_rng(5)
    made = {i: [("user", f"t{x} and more") for x in rng.integers(0, 2, rng.integers(1, 7))] for i in range(60)}
    made |= {100 + i: [("user", "again")] * i for i in range(1, 40)}  # each the beginning of the next
    made |= {200 + i: [("", ""), ("assistant", "")] for i in range(20)}
    rows = [(c, t, role or None, text or None, 1, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, key string")
    ids = spark.createDataFrame([(c,) for c in [*made, 300, 301]], "conv_id long")
    found = prefix_trie.shared_openings(prefix_trie.turn_digests(table), ids).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == _openings(made | {300: [], 301: []})


def test_turns_are_ordered_with_null_first_and_repeated_rows_count(spark):
    rows = [(1, 5, "user", "c"), (1, None, "user", "a"), (1, 5, "user", "b"), (1, 5, "user", "c")]
    digests = prefix_trie.turn_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    alone = {t: prefix_trie.turn_digests(spark.createDataFrame([(1, 1, "user", t)], digests_input())).first().digest for t in "abc"}
    assert [r.digest for r in digests.orderBy("turn").collect()] == [alone[t] for t in "abcc"]


def digests_input() -> str:
    return "conv_id long, turn long, role string, text string"


def test_no_conversations_give_no_openings(spark):
    none = spark.createDataFrame([], digests_input())
    assert prefix_trie.shared_openings(prefix_trie.turn_digests(none), none).count() == 0


def test_shards_are_even_and_only_the_new_one_gains_rows(spark):
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    before = np.zeros(len(keys), np.int64)
    for shards in range(1, 30):
        now = sharding.jump_hash(keys, shards)
        assert set(now[now != before]) <= {shards - 1}
        assert np.bincount(now, minlength=shards).min() > 0.8 * len(keys) / shards
        before = now


def test_slots_have_no_gaps_and_equal_keys_share_a_shard(spark):
    rows = [(i % 40 if i % 7 else None, "x", i) for i in range(300)] + [(7, "y", i) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, shard string, slot int").repartition(5)
    got = sharding.assign_shards(table, ["doc_id"], 4).collect()
    assert len(got) == len(rows)
    assert all(len({r.shard for r in got if r.doc_id == key}) == 1 for key in {r.doc_id for r in got})
    assert all(r.grown_shard in (r.shard, 4) for r in got)
    for shard, size in Counter(r.shard for r in got).items():
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(size))
    assert sharding.assign_shards(table.limit(0), ["doc_id"], 4).count() == 0
    with pytest.raises(ValueError):
        sharding.assign_shards(table, ["doc_id"], 0)


def test_written_shards_hold_every_row_once(spark, tmp_path):
    table = spark.range(500).withColumn("text", F.lit("x"))
    sharding.write_shards(table, ["id"], 3, f"{tmp_path}/shards", files_per_shard=2)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert {(r.id, r.shard) for r in written.collect()} == {(r.id, r.shard) for r in sharding.assign_shards(table, ["id"], 3).collect()}
    assert written.count() == 500


@pytest.mark.parametrize("kind", ["plain", "graded", "repeated", "narrow"])
def test_directions_equal_those_of_a_dense_solver(kind):
    rng = np.random.default_rng(2)
    rows = rng.standard_normal((300, 24))
    if kind == "graded":
        rows *= np.logspace(0, -7, 24)
    if kind == "repeated":
        rows = np.vstack([np.eye(24), -np.eye(24)])
    if kind == "narrow":
        rows = np.repeat(rows[:, :3], 8, axis=1)
    rows = rows - rows.mean(axis=0)
    squares, directions = whitening.principal_directions(np.linalg.qr(rows, mode="r"), 8)
    true = np.linalg.svd(rows, compute_uv=False) ** 2
    kept = 3 if kind == "narrow" else 8
    assert directions.shape == (24, kept) and np.allclose(squares[:kept], true[:kept], rtol=1e-12)
    assert np.allclose((rows @ directions).T @ (rows @ directions), np.diag(squares[:kept]), atol=1e-12 * true[0])


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.standard_normal((900, 6)) @ rng.standard_normal((6, 6)) * 1000) + 1e6
    odd = [None, [], [1.0, None], [float("nan")] * 6, [float("-inf")] * 6]
    table = spark.createDataFrame([(v,) for v in [*vectors.tolist(), *odd[:1], *odd[2:]]], "v array<double>").repartition(20)
    model = whitening.fit_whitening(table, "v", 4)
    assert model.n == 900 and np.array_equal(model.sums, vectors.sum(axis=0))
    parts = table.where(whitening.usable("v")).select("v", whitening.whitened("v", model).alias("w")).collect()
    made = np.array([r.w for r in parts])
    assert np.allclose(np.cov(made.T, bias=True), np.eye(4), atol=1e-9)
    values, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    true = (np.array([r.v for r in parts]) - vectors.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(made), np.abs(true), atol=1e-8)
    equal = spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>")
    for rows in (equal, table.limit(0)):
        assert whitening.fit_whitening(rows, "v", 4).directions.shape[1] == 0


def test_shards_and_whitening_of_whole_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(folder, "documents")).collect()}
    for r in queries.document_shards(spark, folder).collect():
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1 and 0 <= r.shard < 8
    vectors = spark.read.parquet(table_path(folder, "embeddings")).collect()
    kept = {r.vec_id: np.floor(np.array(r.embedding) * 1024).astype(int) + 100_000 for r in vectors if r.embedding and np.isfinite(np.array(r.embedding, float)).all()}
    n, total = len(kept), sum(kept.values())
    rows = queries.whitened_embeddings(spark, folder).collect()
    assert len(rows) == 8 * n
    for r in rows:
        assert r.n == n and r.deviation == int(((n * kept[r.vec_id] - total) ** 2).sum()) and r.identity_error < 1e-9
