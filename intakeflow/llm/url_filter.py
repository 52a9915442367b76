"""Accepting or rejecting URLs by rules and by character language models.

Two Markov models of URL characters, one of accepted and one of rejected URLs,
judge what no rule covers.  The order is variable: each order's estimate is
smoothed towards the next lower one, so long contexts count only where they
were seen.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.words import owners, slices, text_bytes

ORDERS = 6  # a character and up to five before it
CELLS = 1 << 16
SMOOTHING = 4.0

# All digits read as 0: which number a URL holds says nothing.
_SYMBOL = np.array([48 if chr(b).isdigit() and b < 128 else b for b in range(256)], np.uint32)


@dataclass(frozen=True)
class UrlModel:
    """Counts of n-grams for rejected (0) and accepted (1) URLs by order and hash cell, and the least score to accept."""

    counts: np.ndarray
    threshold: float


def _ngrams(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every character, the hash cell of the n-gram of each order that ends there (-1 where the URL is too short), and its URL."""
    data, offsets = text_bytes(pc.utf8_lower(urls))
    symbols, url = _SYMBOL[data], owners(offsets)
    cells = np.full((ORDERS, len(data)), -1, np.int64)
    code = np.zeros(len(data), np.uint32)
    for k in range(ORDERS):
        whole = np.arange(len(data)) - offsets[url] >= k
        code[k:] = (code[k:] + symbols[: len(data) - k] + np.uint32(1)) * np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        cells[k, whole] = code[whole] % CELLS
    return cells, url


def url_scores(urls: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Mean log-likelihood ratio per character of accepted against rejected; 0 for null and empty URLs."""
    out = []
    for part in slices(urls):
        cells, url = _ngrams(part)
        likelihood = []
        for model in counts:
            p = np.full(len(url), 1 / 64)
            seen = np.full(len(url), model[0].sum())
            for k in range(ORDERS):
                here = np.where(cells[k] >= 0, model[k][cells[k]], 0)
                known = cells[k] >= 0
                p = np.where(known, (np.minimum(here, seen) + SMOOTHING * p) / (seen + SMOOTHING), p)
                # The context of the next order is the n-gram of this one that ends a character earlier.
                seen = np.r_[0, here[:-1]]
            likelihood.append(np.log(p))
        sums = np.bincount(url, likelihood[1] - likelihood[0], len(part))
        out.append(sums / np.maximum(np.bincount(url, minlength=len(part)), 1))
    return np.concatenate(out) if out else np.zeros(0)


def fit_urls(labelled: DataFrame) -> UrlModel:
    """Learn from every row of ``labelled`` (columns ``url`` and ``accepted``; rows where either is null are left out).

    The threshold is the score that best separates the two kinds, each
    weighing the same.  Without rows of both kinds it is 0.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, ORDERS, CELLS), np.int64)
        for batch in batches:
            accepted = batch.column("accepted").to_numpy(zero_copy_only=False).astype(int)
            done = 0
            for urls in slices(batch.column("url")):
                cells, url = _ngrams(urls)
                kind = accepted[done + url]
                for k in range(ORDERS):
                    known = cells[k] >= 0
                    total[:, k] += np.bincount(kind[known] * CELLS + cells[k][known], minlength=2 * CELLS).reshape(2, CELLS)
                done += len(urls)
        at = np.flatnonzero(total)
        yield pa.record_batch({"cell": at, "n": total.ravel()[at]})

    rows = labelled.where("url is not null and accepted is not null").select("url", "accepted")
    cells = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * ORDERS * CELLS, np.float32)
    counts[cells["cell"].to_numpy(np.int64)] = cells["n"]
    counts = counts.reshape(2, ORDERS, CELLS)

    steps = F.round(url_score(F.col("url"), counts) * 100).cast("int").alias("step")
    spread = rows.select("accepted", steps).groupBy("step").agg(F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad"))
    spread = spread.toPandas().sort_values("step")
    if spread.empty or not spread["good"].sum() or not spread["bad"].sum():
        return UrlModel(counts, 0.0)
    gain = (spread["bad"].cumsum() / spread["bad"].sum() - spread["good"].cumsum() / spread["good"].sum()).to_numpy()
    return UrlModel(counts, float(spread["step"].iloc[int(np.argmax(gain))] + 0.5) / 100)


def url_score(url: Column, counts: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def score(urls: pa.Array) -> pa.Array:
        return pa.array(url_scores(urls, counts))

    return score(url)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII letters in lower case; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (a short list such as ``example.com/en/``) that fits, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict`` (allow or block) to ``pages``, which has a column ``url``.

    Columns of these names are replaced.  URLs that a rule allows or blocks
    teach the two models, which judge the others; a null URL has score 0.
    """
    ruled = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    ruled = ruled.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    allowed = F.when(F.col("rule").isNotNull(), F.col("rule").isin(list(allow)))
    model = fit_urls(ruled.select("url", allowed.alias("accepted")))
    judged = ruled.withColumn("score", url_score(F.col("url"), model.counts))
    return judged.withColumn("verdict", F.when(F.coalesce(allowed, F.col("score") >= model.threshold), "allow").otherwise("block"))
