"""Jobs over the tables of a corpus folder, each applying one operator to a whole table.

Every function takes a SparkSession and the folder that holds the tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.byte_bpe import bpe_decode, bpe_encode, read_ranks, token_bytes
from intakeflow.llm.fingerprints import compare_versions, fingerprint, fingerprint_text, paragraph_digests, with_next
from intakeflow.llm.language_id import fit_languages, identify_language
from intakeflow.llm.mixing import mix_sources
from intakeflow.llm.near_duplicates import near_duplicate_groups
from intakeflow.llm.repeated_passages import remove_repeated_passages
from intakeflow.llm.secrets import find_secrets
from intakeflow.llm.sharding import assign_shards
from intakeflow.llm.storage import small_batches, store
from intakeflow.llm.toxicity import ToxicityModel, fit_toxicity, toxicity_score
from intakeflow.llm.url_filter import judge_urls
from intakeflow.llm.vector_search import search_vectors
from intakeflow.llm.whitening import fit_whitening, identity_error, usable, whitened
from intakeflow.sources.tables import table_path

REPEATED_LINE_WORDS = 8  # shorter lines, such as "And.", recur without being copied
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOXIC_FROM = 0.7
TOXICITY_SAMPLE = 20_000
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_REPEATS = 2
ALLOWED_URLS = ("com/", "www.example.com/en/")
SHARDS = 8
COMPONENTS = 8
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return small_batches(spark).read.parquet(table_path(tables_dir, name))


def _fold(key: str, folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 for each id, which sets rows aside for testing a model."""
    return F.crc32(F.col(key).cast("string")) % folds


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 other vectors with the largest inner product, for each embedding whose vec_id is divisible by 20.

    Components count in whole 64ths.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = read_corpus(spark, tables_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    found = search_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines of 8 words or more, and the passages of 25, that an earlier one has, and where they were."""
    return remove_repeated_passages(read_corpus(spark, tables_dir, "documents"), line_words=REPEATED_LINE_WORDS)


def version_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited version of it, and how like they are to each other and to the next document.

    The edited version has the beginning of the next document in place of its own second half.
    """
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    start = F.substring("text", F.lit(1), F.length("text") - half)
    both = with_next(docs, ["text"]).withColumn("edited", F.concat(start, F.substring("next_text", F.lit(1), half)))
    both = both.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        paragraph_digests(F.col("text")).alias("own"),
        paragraph_digests(F.col("edited")).alias("changed"),
        paragraph_digests(F.col("next_text")).alias("following"),
    )
    prints = both.withColumns({f"{name}_print": fingerprint(F.col(name)) for name in ("own", "changed", "following")})
    compared = compare_versions(prints, "to_edited", "own_print", "changed_print", "own", "changed")
    compared = compare_versions(compared, "to_next", "own_print", "following_print", "own", "following")
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint_text(F.col("own_print")).alias("fingerprint"),
        fingerprint_text(F.col("changed_print")).alias("edited_fingerprint"),
        F.col("to_edited.likeness").alias("near_edited"),
        F.col("to_next.likeness").alias("near_next"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document holds, a digest of those found by pattern, and all spans."""
    found = find_secrets(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again: the number of tokens, and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(VOCABULARY)
    encoded = read_corpus(spark, tables_dir, "documents").select("doc_id", bpe_encode(F.col("text"), ranks).alias("tokens"))
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(token_bytes(F.col("tokens")), 256).alias("ids_sha256"),
        F.sha2(bpe_decode(F.col("tokens"), ranks), 256).alias("decoded_sha256"),
    )


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model from at most 20,000 labelled documents outside the test fold.

    Which rows are used is settled on the ids, those with the smallest hashes, so every run learns from the same and the
    labels sent to all tasks are no more than that.
    """
    usable = labels.where((_fold("doc_id", 3) != 1) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXICITY_SAMPLE)
    return fit_toxicity(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), sample_rows=TOXICITY_SAMPLE)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that has not seen the documents held out."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = learn_toxicity(docs, read_corpus(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select("doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    return near_duplicate_groups(read_corpus(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model that has not seen the documents held out, and whether it resembles any the model knows."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold("doc_id", 4) != 2))
    judged = docs.select("doc_id", identify_language(F.col("text"), model).alias("found"))
    held_out = (_fold("doc_id", 4) == 2).alias("held_out")
    return judged.select("doc_id", held_out, F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.known").alias("known"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document, with sources weighing 3, 1 and 2 in turn."""
    mixed = mix_sources(read_corpus(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to fetch each page, by the longest rule that fits its URL or else by what the rules taught."""
    judged = judge_urls(read_corpus(spark, tables_dir, "pages").select("page_id", "url"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one of eight shards that each document belongs to, its place there, and its shard if there were nine."""
    docs = read_corpus(spark, tables_dir, "documents")
    stored_text = F.encode("text", "utf-8")
    narrow = docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(stored_text, F.lit(b""))).alias("text_crc32")
    )
    dealt = assign_shards(narrow, ["doc_id"], SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight directions of largest variance, each scaled to variance 1.

    Entries count in whole 1024ths, moved by 100,000.  ``deviation`` is the
    squared distance to the mean, times the square of the number of vectors,
    and null where 64 bits cannot hold it.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = read_corpus(spark, tables_dir, "embeddings").where(usable("embedding")).select("vec_id", whole.alias("vector"))
    model = fit_whitening(vectors, "vector", COMPONENTS)
    sums = F.array(*[F.lit(int(total)) for total in model.sums]).cast("array<long>")
    squares = F.transform(F.zip_with("vector", sums, lambda x, total: x * model.n - total), lambda d: F.try_multiply(d, d))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), F.try_add)
    found = store(vectors.select("vec_id", deviation.alias("deviation"), whitened("vector", model).alias("parts")), "whitened")
    kept = model.directions.shape[1]
    explained = F.array(*[F.lit(float(v / model.variances.sum())) for v in model.variances[:kept]]).cast("array<double>")
    error = F.lit(identity_error(found, "parts", kept)).cast("double")
    rows = found.select("vec_id", "deviation", F.posexplode("parts").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        error.alias("identity_error"),
    )
