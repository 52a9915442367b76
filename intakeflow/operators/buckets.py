"""Lasting tables in hash buckets, of which a load rewrites only those that its rows fall into.

The rows of a bucket lie in the folder of the load that wrote them last:
``rows/v=<load>/_bucket=<number>``.  A short list under ``current`` names that
load for each bucket.  It is written last, as a new version, so a load that
stops before has changed nothing and can be run again, and whoever reads an
earlier version still finds its files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.merge import commit, folders, next_version, read_current, upsert

BUCKETS = 32
CURRENT_SCHEMA = "bucket INT, load INT, buckets INT"


class BucketedTable:
    """The current state of a table in ``folder`` whose rows are dealt to buckets by a hash of the columns ``by``.

    The number of buckets is settled by the first load; about one for each
    gigabyte of the table suits large ones.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, by: list[str], buckets: int = BUCKETS):
        self.spark, self.folder, self.schema, self.by = spark, folder, schema, by
        current = read_current(spark, f"{folder}/current", CURRENT_SCHEMA).collect()  # a row per bucket
        self.loads = {r.bucket: r.load for r in current}
        self.buckets = current[0].buckets if current else buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.by), F.lit(self.buckets)).cast("int")

    def touched(self, *tables: DataFrame) -> set[int]:
        """The buckets that rows of these tables, which have the columns ``by``, fall into."""
        return {r[0] for rows in tables for r in rows.select(self._bucket()).distinct().collect()}

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        wanted = self.loads if buckets is None else self.loads.keys() & set(buckets)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/rows/v={self.loads[b]}/_bucket={b}" for b in sorted(wanted)])

    def replace(self, rows: DataFrame, buckets: set[int]) -> BucketedTable:
        """The table with ``rows`` as all that these buckets hold; the files of the others stay as they are."""
        if not buckets:
            return self
        load = next_version(self.spark, f"{self.folder}/rows")
        target = f"{self.folder}/rows/v={load}"
        dealt = rows.withColumn("_bucket", self._bucket()).hint("rebalance", "_bucket")  # large buckets become several files
        dealt.write.mode("error").partitionBy("_bucket").parquet(target)
        written = {int(name.removeprefix("_bucket=")) for name in folders(self.spark, target) if name.startswith("_bucket=")}
        loads = {b: n for b, n in self.loads.items() if b not in buckets} | dict.fromkeys(written, load)
        listed = self.spark.createDataFrame([(b, n, self.buckets) for b, n in loads.items()], CURRENT_SCHEMA)
        commit(listed.coalesce(1), f"{self.folder}/current")
        return BucketedTable(self.spark, self.folder, self.schema, self.by, self.buckets)

    def merge(self, incoming: DataFrame, key: list[str], priority: Column | None = None) -> BucketedTable:
        """Merge rows by key as :func:`upsert` does; ``by`` must be the same for all rows of a key.

        ``incoming`` is read twice, so store it first where it is costly.
        """
        buckets = self.touched(incoming)
        return self.replace(upsert(self.read(buckets), incoming, key, priority), buckets)
