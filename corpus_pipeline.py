"""The corpus pipeline: from raw documents to the token ids that a language model is trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm import queries
from intakeflow.llm.byte_bpe import bpe_decode, bpe_encode, read_ranks
from intakeflow.llm.mixing import repeat_documents
from intakeflow.llm.near_duplicates import keep_one_of_each_group
from intakeflow.llm.secrets import mask_secrets, secret_spans
from intakeflow.llm.storage import small_batches, store
from intakeflow.llm.toxicity import toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = queries.learn_toxicity(docs, queries.read_corpus(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), model) < queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id."""
    return keep_one_of_each_group(docs)


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with a mask in place of every secret in their texts."""
    found = docs.withColumn("_secrets", secret_spans(F.col("text")))
    masked = found.withColumn("text", mask_secrets(F.col("text"), F.col("_secrets"))).withColumn("n_chars", F.length("text").cast("long"))
    return masked.select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A mix of one and a half times the words, with sources weighing 3, 1 and 2 in turn; a document taken twice is there twice."""
    return repeat_documents(docs, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MIX_REPEATS)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    ranks = read_ranks(queries.VOCABULARY)
    small_batches(spark)
    encoded = docs.withColumn("tokens", bpe_encode(F.col("text"), ranks))
    same = bpe_decode(F.col("tokens"), ranks) == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return encoded.select("doc_id", "lang", "source", F.size("tokens").cast("long").alias("n_tokens"), "tokens", same.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_credentials),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each returns is stored and read by the next."""
    docs = queries.read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
