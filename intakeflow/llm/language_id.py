"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams.  The vectors of each
language are clustered, so that one language can have several kinds of text,
and a text gets the language of the centroid at the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.words import owners, slices, text_bytes

DIMENSIONS = 4096

# ASCII characters other than letters all read as a space.
_LETTER = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, unit centroids, the language of each and the least cosine each accepts."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    accepts: np.ndarray


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed trigram occurs in each text: one row per text."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    letters = _LETTER[data]
    text = owners(offsets)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    whole = text[2:] == text[:-2]
    cells = text[:-2][whole] * DIMENSIONS + code[whole]
    return np.bincount(cells, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _unit(np.sqrt(trigram_counts(texts).astype(np.float32)) * idf)


def _cluster(vectors: np.ndarray, clusters: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of k-means on the sphere, started from far-apart members."""
    centres = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[np.argmin((vectors @ np.array(centres).T).max(axis=1))])
    found = np.array(centres)
    for _ in range(rounds):
        nearest = np.argmax(vectors @ found.T, axis=1)
        found = _unit(np.array([vectors[nearest == i].mean(axis=0) if (nearest == i).any() else found[i] for i in range(len(found))]))
    return found


def fit_languages(labelled: DataFrame, rows_per_language: int = 1500, clusters: int = 4, rejected_share: float = 0.01) -> LanguageModel:
    """Learn from ``labelled`` (columns ``doc_id``, ``text`` and ``lang``; rows where one of the last two is null are left out).

    Document frequencies count every row.  Centroids are fitted to a sample
    of about ``rows_per_language`` rows of each language, one language to a
    task; they are drawn by doc_id, so that copies of a text are not drawn
    together.  A centroid accepts the cosines that all but ``rejected_share`` of
    its sample reach.  Without any row the model has no language.
    """

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            done = 0
            for texts in slices(batch.column("text")):
                present = trigram_counts(texts) > 0
                own = langs[done : done + len(texts)]
                for lang in set(own):
                    total = seen.setdefault(lang, [0, np.zeros(DIMENSIONS, np.int64)])
                    total[0] += int((own == lang).sum())
                    total[1] += present[own == lang].sum(axis=0)
                done += len(texts)
        for lang, (rows, counts) in seen.items():
            cells = np.append(np.arange(DIMENSIONS), -1)
            yield pa.record_batch({"lang": [lang] * len(cells), "cell": cells, "texts": np.append(counts, rows)})

    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counted = rows.mapInArrow(frequencies, "lang string, cell long, texts long").groupBy("lang", "cell").agg(F.sum("texts").alias("texts")).toPandas()
    sizes = counted[counted["cell"] == -1].set_index("lang")["texts"].to_dict()
    if not sizes:
        return LanguageModel(np.zeros(DIMENSIONS, np.float32), np.zeros((0, DIMENSIONS), np.float32), [], np.zeros(0))
    frequency = counted[counted["cell"] >= 0].groupby("cell")["texts"].sum().sort_index().to_numpy()
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)).astype(np.float32)

    def centroids(key: tuple, table: pa.Table) -> pa.Table:
        texts = table.column("text").combine_chunks()
        vectors = np.concatenate([_vectors(part, idf) for part in slices(texts)])
        found = _cluster(vectors, clusters)
        cosines = vectors @ found.T
        nearest = np.argmax(cosines, axis=1)
        least = [float(np.quantile(cosines[nearest == i, i], rejected_share)) if (nearest == i).any() else 1.0 for i in range(len(found))]
        return pa.table({"lang": [key[0].as_py()] * len(found), "centroid": pa.array(found.astype(np.float32).tolist(), pa.list_(pa.float32())), "accepts": least})

    share = F.create_map(*[F.lit(x) for lang, n in sorted(sizes.items()) for x in (lang, min(1.0, rows_per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.element_at(share, F.col("lang")) * (1 << 30)
    fitted = rows.where(drawn).groupBy("lang").applyInArrow(centroids, "lang string, centroid array<float>, accepts double").toPandas()
    fitted = fitted.sort_values(["lang", "accepts"])
    vectors = np.array(fitted["centroid"].tolist(), np.float32).reshape(len(fitted), DIMENSIONS)
    return LanguageModel(idf, vectors, fitted["lang"].tolist(), fitted["accepts"].to_numpy())


def identify_language(text: Column, model: LanguageModel) -> Column:
    """A struct per whole text: ``lang``, its cosine ``score`` from 0 to 1, and ``known``.

    ``known`` is false when the text is farther from the nearest centroid than
    that centroid accepts: likely a language the model never saw.  Texts that
    are null or hold no letter have ``lang`` ``und`` and score 0; so has every
    text when the model knows no language.
    """

    @F.arrow_udf("lang string, score double, known boolean")
    def nearest(texts: pa.Array) -> pa.Array:
        langs, scores, known = [], [], []
        for part in slices(texts):
            if not model.languages:
                best, score = np.zeros(len(part), int), np.zeros(len(part))
            else:
                cosines = _vectors(part, model.idf) @ model.centroids.T
                best, score = np.argmax(cosines, axis=1), np.clip(cosines.max(axis=1), 0, 1)
            langs += [model.languages[i] if model.languages else "und" for i in best]
            scores.append(score.astype(float))
            known.append(score >= model.accepts[best] if model.languages else np.zeros(len(part), bool))
        none = [np.zeros(0)]
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(np.concatenate(scores or none)), pa.array(np.concatenate(known or none).astype(bool))], ["lang", "score", "known"]
        )

    blank = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("known"))
    return F.when(text.rlike(r"\p{L}"), nearest(text)).otherwise(blank)
