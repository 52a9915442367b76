"""Removal of passages that repeat across or within documents.

A passage is a number of words in a row; ASCII letter case, punctuation and
spacing do not count.  The document with the smallest doc_id keeps it, later
ones lose it.  To compare every passage of every document would take a row per
word, so a sample of shorter runs of words is compared first.  It holds at
least one run of each passage, always the same one, and only passages whose run
is in several documents are compared themselves.  Whole lines can be compared
too, from a shorter length on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.storage import store
from intakeflow.llm.words import hash_runs, hash_words, owners, slices, text_bytes

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_LINE_END = np.array([chr(b) in "\n\r" for b in range(256)])


class Passages:
    """The words of many texts, and all passages of ``length`` words in them.

    ``bounds`` tells where the words of each text begin, with the end as last
    item, and ``points`` the code point of its text at which a word begins.
    Passage i begins at word i.  ``digests`` identifies it and ``samples`` the
    run of words that stands for it; where ``whole`` is false, the text ends
    before the passage does.  ``lines`` has the first and last-plus-one word of
    each line of at least ``line_words`` words, and ``line_digests`` identifies
    these; both are empty where ``line_words`` is None.
    """

    def __init__(self, texts: pa.Array, length: int, line_words: int | None):
        data, offsets = text_bytes(texts)
        words, starts, stops = hash_words(_LOWER[data], offsets)
        self.bounds = np.searchsorted(starts, offsets)
        self.text = owners(self.bounds)
        points = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
        self.points = points[starts] - points[offsets[self.text]]
        places = np.arange(max(0, len(words) - length + 1))
        self.digests = hash_runs(words, places, places + length)
        self.whole = self.text[places] == self.text[places + length - 1]
        short = (3 * length + 4) // 5
        places = np.arange(max(0, len(words) - short + 1))
        runs = hash_runs(words, places, places + short)
        self.samples = sliding_window_view(runs, length - short + 1).min(axis=1) if len(self.digests) else self.digests
        self.lines = np.zeros((0, 2), np.int64)
        if line_words is not None and len(words):
            ended = np.r_[0, np.cumsum(_LINE_END[data])]
            first = np.flatnonzero(np.r_[True, (self.text[1:] != self.text[:-1]) | (ended[starts[1:]] > ended[stops[:-1]])])
            stop = np.r_[first[1:], len(words)]
            self.lines = np.column_stack([first, stop])[stop - first >= line_words]
        self.line_digests = hash_runs(words, self.lines[:, 0], self.lines[:, 1])

    def distinct(self, digests: np.ndarray, chosen: np.ndarray, chosen_lines: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        """Each distinct digest of each text, of the passages and lines chosen, with the id of the text."""
        text = np.r_[self.text[np.flatnonzero(chosen)], self.text[self.lines[chosen_lines, 0]]]
        digests = np.r_[digests[chosen], self.line_digests[chosen_lines]]
        order = np.lexsort((digests, text))
        text, digests = text[order], digests[order]
        new = np.r_[True, (text[1:] != text[:-1]) | (digests[1:] != digests[:-1])][: len(text)]
        return pa.record_batch({"digest": digests[new].view(np.int64), "doc_id": ids[text[new]].astype(np.int64)})

    def lines_of(self, i: int) -> slice:
        """The lines of text i."""
        return slice(*np.searchsorted(self.lines[:, 0], self.bounds[i : i + 2]))


def _is_known(digests: np.ndarray, known: pa.ListScalar) -> np.ndarray:
    if not known.is_valid:
        return np.zeros(len(digests), bool)
    return np.isin(digests.view(np.int64), known.values.to_numpy(zero_copy_only=False))


def _sampled(length: int, line_words: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: the runs of words that stand for the passages of each document, and its lines."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in slices(batch.column("text")):
                found = Passages(texts, length, line_words)
                yield found.distinct(found.samples, found.whole, np.ones(len(found.lines), bool), ids[done:])
                done += len(texts)

    return sample


def _candidates(length: int, line_words: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: the passages of each document whose run of words is ``known`` to be in several, and such lines."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in slices(batch.column("text")):
                found = Passages(texts, length, line_words)
                chosen, lines = found.whole.copy(), np.zeros(len(found.lines), bool)
                for i in range(len(texts)):
                    own = slice(found.bounds[i], found.bounds[i + 1])
                    known = batch.column("known")[done + i]
                    chosen[own] &= _is_known(found.samples[own], known)
                    lines[found.lines_of(i)] = _is_known(found.line_digests[found.lines_of(i)], known)
                yield found.distinct(found.digests, chosen, lines, ids[done:])
                done += len(texts)

    return choose


def _in_several(seen: DataFrame) -> DataFrame:
    """The rows whose digest several documents have, with the ``first`` of these."""
    shared = seen.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return seen.join(shared.select("digest", "first"), "digest")


def _repeated_words(digests: np.ndarray, again: np.ndarray, n_words: int, length: int) -> np.ndarray:
    """Which words of a text stand in a passage that is known from elsewhere (``again``) or stands further up, not overlapping."""
    _, first, same = np.unique(digests, return_index=True, return_inverse=True)
    places = np.flatnonzero(again | (np.arange(len(digests)) - first[same] >= length))
    change = np.bincount(places, minlength=n_words + 1) - np.bincount(places + length, minlength=n_words + 1)
    return np.cumsum(change)[:n_words] > 0


def remove_repeated_passages(docs: DataFrame, min_words: int = 25, line_words: int | None = None) -> DataFrame:
    """Each row of ``docs`` (columns ``doc_id`` and ``text``; others are left out) without passages that an earlier document has.

    Returns ``doc_id``, ``text`` (what is kept) and ``removed``: the spans cut
    out, as offsets in code points of the original text, so that every kept
    character can be traced back.  Earlier means a smaller doc_id, or the same
    text further up.  Every passage of at least ``min_words`` words in a row
    goes, wherever it begins and ends; shorter ones, such as stock phrases,
    stay.  With ``line_words``, each later copy of a whole line of at least so
    many words goes too; 1 takes even lines such as ``And.``.  Null texts stay null, empty ones empty.  Rows without doc_id lose
    only what they repeat themselves, and rows that repeat a doc_id count as
    one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                found = Passages(texts, min_words, line_words)
                kept, removed = [], []
                for i in range(len(texts)):
                    whole = batch.column("text")[done + i].as_py()
                    first, stop = found.bounds[i], found.bounds[i + 1]
                    digests = found.digests[first : max(first, stop - min_words + 1)]
                    known = batch.column("known")[done + i]
                    gone = _repeated_words(digests, _is_known(digests, known), stop - first, min_words)
                    lines = found.line_digests[found.lines_of(i)]
                    again = _is_known(lines, known) | ~np.isin(np.arange(len(lines)), np.unique(lines, return_index=True)[1])
                    for a, b in found.lines[found.lines_of(i)][again] - first:
                        gone[a:b] = True
                    spans = []
                    if gone.any():
                        borders = np.append(found.points[first:stop], len(whole))
                        spans = borders[np.flatnonzero(np.diff(np.r_[False, gone, False])).reshape(-1, 2)].tolist()
                        edges = [0, *(x for span in spans for x in span), len(whole)]
                        whole = "".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    kept.append(whole)
                    removed.append([{"start": a, "end": b} for a, b in spans])
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id").slice(done, len(texts)),
                        "text": pa.array(kept, pa.string()),
                        "removed": pa.array(removed, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
                    }
                )
                done += len(texts)

    def by_document(rows: DataFrame) -> DataFrame:
        return rows.groupBy("doc_id").agg(F.collect_set("digest").alias("known"))

    docs = docs.select("doc_id", "text")
    columns = "digest long, doc_id long"
    samples = store(docs.where("doc_id is not null").mapInArrow(_sampled(min_words, line_words), columns), "samples")
    hinted = docs.join(by_document(_in_several(samples)), "doc_id")
    passages = store(hinted.mapInArrow(_candidates(min_words, line_words), columns), "passages")
    known = by_document(_in_several(passages).where("doc_id > first"))
    return docs.join(known, "doc_id", "left").mapInArrow(cut, "doc_id long, text string, removed array<struct<start:long,end:long>>")
