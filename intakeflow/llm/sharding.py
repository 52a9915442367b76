"""Dealing rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, without a
table of who holds what.  With one more shard, that shard takes its fair part
of the rows and no row moves between the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.storage import store
from intakeflow.operators.running import ADD, running


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards`` - 1.

    Every key jumps to ever higher shards, each jump drawn from its own
    random sequence, and stays in the last one that exists; it takes about
    ln(shards) jumps.
    """
    state, shard = keys.astype(np.uint64), np.zeros(len(keys), np.int64)
    jumping = np.arange(len(keys))
    while len(jumping):
        state[jumping] = state[jumping] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[jumping] >> np.uint64(33)).astype(np.float64) + 1
        target = ((shard[jumping] + 1) * (2.0**31 / draw)).astype(np.int64)
        lands = target < shards
        jumping = jumping[lands]
        shard[jumping] = target[lands]
    return shard


def shard_of(keys: list[str], shards: int) -> Column:
    """The shard of a row among ``shards`` by the values of its ``keys``; a null counts as a value of its own."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(np.int64), shards))

    # Each null is hashed as a flag, since Spark's hash passes over nulls.
    return jump(F.xxhash64(*[part for key in keys for part in (F.col(key).isNull(), F.col(key))]))


def assign_shards(rows: DataFrame, keys: list[str], shards: int) -> DataFrame:
    """``rows`` with their ``shard``, their ``slot`` in it, and the ``grown_shard`` they would have with one shard more.

    Slots count from 0 without gaps in every shard.  Rows with equal keys, null
    ones included, share a shard.  Columns of these three names are replaced.
    The rows are stored with a number each, by which slots are counted in
    blocks, so a shard may hold any part of the rows.  Pass only the columns
    that are wanted.
    """
    dealt = rows.withColumns({"shard": shard_of(keys, shards), "grown_shard": shard_of(keys, shards + 1)})
    dealt = store(dealt.withColumn("_row", F.monotonically_increasing_id()), "shards")
    placed = running(dealt, ["shard"], "_row", {"slot": (F.lit(1), ADD)}).withColumn("slot", F.col("slot") - 1)
    return placed.select(*[c for c in rows.columns if c not in ("shard", "slot", "grown_shard")], "shard", "slot", "grown_shard")


def write_shards(rows: DataFrame, keys: list[str], shards: int, path: str, files_per_shard: int = 16) -> None:
    """Write ``rows`` as Parquet to a new folder ``path``, each shard to a folder of its own.

    Every shard is written by ``files_per_shard`` tasks, whatever its keys.
    """
    dealt = rows.withColumn("shard", shard_of(keys, shards))
    spread = dealt.repartition(shards * files_per_shard, "shard", F.pmod(F.monotonically_increasing_id(), F.lit(files_per_shard)))
    spread.write.mode("error").partitionBy("shard").parquet(path)
