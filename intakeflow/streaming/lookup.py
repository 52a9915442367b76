"""Streaming account lookup against an extract that keeps changing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.operators.lookup import lookup_versions, query_nino
from intakeflow.session import configure, run_dir
from intakeflow.sources.tables import read_table
from intakeflow.streaming.sources import distinct_deliveries, read_stream
from intakeflow.streaming.waiting import keep_waiting, read_waiting

QUERY = ["request_id", "resource", "nino", "received_at"]
ANSWER = ["request_id", "resource", "nino", "found", "account_number", "balance", "closed_on"]
SCHEMA = (
    "request_id BIGINT, resource STRING, nino STRING, received_at TIMESTAMP, found BOOLEAN, account_number STRING, balance DOUBLE, closed_on DATE"
)


def stream_lookup_accounts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each account query matched to the account extract as it stood when the query was received.

    Every micro-batch reads the changes of the extract that are there by then.
    An answer is final, and is never written again, once a change later than
    its query is known; until then the query waits and each micro-batch answers
    it anew.  So a query sees the same extract however late it is logged and
    however the input is cut.  ``out_dir`` names the folder of an earlier run to
    go on with.
    """
    configure(spark)
    out = out_dir or run_dir(spark, "stream_lookup_accounts")
    arrived = distinct_deliveries(read_stream(spark, tables_dir, "account_queries").withColumn("nino", query_nino(F.col("params"))).select(*QUERY))

    def answer(queries: DataFrame, batch_id: int | None = None) -> DataFrame:
        versions = read_table(spark, tables_dir, "account_versions")
        known_until = versions.agg(F.max("changed_at")).first()[0]
        certain = F.col("nino").isNull() | F.coalesce(F.col("received_at") < F.lit(known_until).cast("timestamp"), F.lit(False))
        return lookup_versions(queries.select(*QUERY), versions).withColumn("waiting", (~certain).cast("int"))

    keep_waiting(arrived, f"{out}/answers", f"{out}/checkpoint", answer).awaitTermination()
    final, waiting = read_waiting(spark, f"{out}/answers", SCHEMA)
    return final.select(*ANSWER).union(answer(waiting).select(*ANSWER))
