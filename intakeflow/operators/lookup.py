"""Bulk account and claimant lookups as joins to the provider's and agency's extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from intakeflow.functions.text import nino_key


def query_nino(params: Column) -> Column:
    """The first value of the ``nino`` parameter as a key (no white space, upper case), null when absent."""
    nino_param = F.filter(params, lambda p: p["name"] == "nino")
    first_value = F.get(F.get(nino_param, 0)["values"], 0)
    return nino_key(first_value)


def _left_lookup(df: DataFrame, key: str, extract: DataFrame, extract_key: str, columns: list[str]) -> DataFrame:
    """Left-join ``extract`` on a nullable key without routing all null keys to one task.

    Rows without a key cannot match, so they skip the join and get null
    columns; the rest join by key.  The extract has one row per key, and
    adaptive execution broadcasts it when it is small at run time or splits a
    hot key's partition otherwise.
    """
    right = extract.select(F.col(extract_key).alias("_key"), *columns, F.lit(True).alias("found"))
    keyed = df.filter(F.col(key).isNotNull()).join(right, F.col(key) == F.col("_key"), "left").drop("_key")
    keyless = df.filter(F.col(key).isNull())
    for name in columns:
        keyless = keyless.withColumn(name, F.lit(None).cast(right.schema[name].dataType))
    keyless = keyless.withColumn("found", F.lit(False))
    return keyed.withColumn("found", F.coalesce(F.col("found"), F.lit(False))).unionByName(keyless)


def lookup_accounts(requests: DataFrame, accounts: DataFrame, columns: tuple[str, ...] = ("account_number", "balance", "closed_on")) -> DataFrame:
    """Match each account query to the account extract by the NINO it carries, with a ``found`` flag."""
    keyed = requests.withColumn("nino", query_nino(F.col("params")))
    return _left_lookup(keyed, "nino", accounts, "nino", list(columns))


def check_claimants(checks: DataFrame, claimants: DataFrame) -> DataFrame:
    """Claimant flags for each check: ``uc_claimant`` Y/N and ``within_threshold`` (earnings <= threshold)."""
    keyed = checks.withColumn("_nino_key", nino_key(F.col("nino")))
    joined = _left_lookup(keyed, "_nino_key", claimants, "nino", ["earnings"])
    earnings = F.col("earnings")
    return joined.withColumns(
        {
            "uc_claimant": F.when(F.col("found"), F.lit("Y")).otherwise(F.lit("N")),
            "within_threshold": F.when(F.col("found") & earnings.isNotNull(), F.when(earnings <= F.col("threshold"), "Y").otherwise("N")),
        }
    ).drop("_nino_key")


ANSWERS = ("account_number", "balance", "closed_on")


def lookup_versions(requests: DataFrame, versions: DataFrame, at: str = "received_at") -> DataFrame:
    """Match requests with a ``nino`` to the account extract as it stood at the time in the column ``at``.

    ``versions`` holds a row for every change of the extract.  A version is in
    force from its ``changed_at`` until that of the NINO's next one; of several
    changes at one time the last loaded counts.  ``found`` is false, and the
    account's columns are null, without a version or after a removal.
    """
    later = Window.partitionBy("nino").orderBy("changed_at", "version_id")
    spans = versions.select(F.col("nino").alias("_key"), "removed", *ANSWERS, F.col("changed_at").alias("_from"), F.lead("changed_at").over(later).alias("_until"))
    in_force = (F.col("_from") <= F.col(at)) & (F.col("_until").isNull() | (F.col(at) < F.col("_until")))
    keyed = requests.where(F.col("nino").isNotNull()).join(spans, (F.col("nino") == F.col("_key")) & in_force, "left").drop("_key", "_from", "_until")
    found = F.coalesce(~F.col("removed"), F.lit(False))
    keyed = keyed.withColumn("found", found)
    keyed = keyed.withColumns({name: F.when(F.col("found"), F.col(name)) for name in ANSWERS}).drop("removed")
    keyless = requests.where(F.col("nino").isNull()).withColumn("found", F.lit(False))
    return keyed.unionByName(keyless, allowMissingColumns=True)
