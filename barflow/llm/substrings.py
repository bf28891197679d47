"""Repeated word passages across documents, found by Rabin-Karp hashes of fixed-length windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import arrow_pass, join_spread, keeping_columns, stored
from barflow.llm.words import Words, covered, sequence_hashes, sliding_min, split, window_hashes

ANCHOR_WORDS = 8


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word and hash of every window within one document, and its anchor.

    The anchor is the smallest hash of the short runs inside the window: equal
    windows have equal anchors, and neighbouring windows mostly share theirs.
    """
    hashes = window_hashes(words.value, width)
    if not len(hashes):
        return np.zeros(0, dtype=np.int64), hashes, hashes
    doc, short = words.doc, min(ANCHOR_WORDS, width)
    start = np.flatnonzero(doc[:len(hashes)] == doc[width - 1:])
    anchors = sliding_min(window_hashes(words.value, short), width - short + 1)
    return start, hashes[start], anchors[start]


def _anchors(batch: pa.RecordBatch, width: int) -> dict[str, pa.Array]:
    words = split(batch.column("text"))
    start, _, anchors = _windows(words, width)
    doc = words.doc[start]
    order = np.lexsort((anchors, doc))
    doc, anchors = doc[order], anchors[order]
    new = np.append(True, (np.diff(doc) != 0) | (anchors[1:] != anchors[:-1]))[:len(doc)]
    doc, anchors = doc[new], anchors[new]
    return {"doc_id": batch.column("doc_id").take(pa.array(doc)), "anchor": _signed(anchors),
            "content": _signed(sequence_hashes(words.value, words.first)[doc])}


def _shared_windows(batch: pa.RecordBatch, width: int) -> dict[str, pa.Array]:
    """Windows whose anchor is among their document's ``anchors``."""
    words = split(batch.column("text"))
    start, hashes, anchors = _windows(words, width)
    content = sequence_hashes(words.value, words.first)
    doc = words.doc[start]
    begins = np.searchsorted(doc, np.arange(batch.num_rows + 1))
    chosen = np.zeros(len(start), dtype=bool)
    for k, (expected, wanted) in enumerate(zip(batch.column("content").to_pylist(), batch.column("anchors"))):
        if int(content[k:k + 1].view(np.int64)[0]) == expected:
            part = slice(begins[k], begins[k + 1])
            chosen[part] = np.isin(anchors[part].view(np.int64), wanted.values.to_numpy())
    doc = doc[chosen]
    return {"doc_id": batch.column("doc_id").take(pa.array(doc)), "content": _signed(content[doc]),
            "start": pa.array(start[chosen] - words.first[doc], pa.int32()), "window": _signed(hashes[chosen])}


def _remove(batch: pa.RecordBatch, width: int) -> dict[str, pa.Array]:
    words = split(batch.column("text"))
    content = sequence_hashes(words.value, words.first).view(np.int64)
    removed, texts = [], []
    raw = words.data.tobytes()
    for k, (text, found) in enumerate(zip(batch.column("text").to_pylist(), batch.column("repeats").to_pylist())):
        a, b = words.first[k], words.first[k + 1]
        starts = next((r["starts"] for r in found or () if r["content"] == content[k]), None)
        gone = np.zeros(b - a, dtype=bool) if starts is None else covered(
            np.array(starts, dtype=np.int64), width, b - a) if starts else np.ones(b - a, dtype=bool)
        n = int(gone.sum())
        removed.append(n)
        if n:
            stay = np.flatnonzero(~gone) + a
            text = b" ".join([raw[i:j] for i, j in zip(words.start[stay].tolist(), words.end[stay].tolist())]).decode()
        texts.append(text)
    return {"text": pa.array(texts, pa.string()), "n_words": pa.array(words.counts), "n_removed": pa.array(removed, pa.int64())}


def drop_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Remove passages of ``width`` or more words that a document with a smaller ``doc_id`` also holds.

    Words are runs without white space.  A word goes if any window of ``width``
    words that covers it also starts in an earlier document; overlapping windows
    thus merge into the longest intervals.  Windows are judged on the texts as they
    come.  A text that loses words is its other words joined by single spaces; any
    other text stays as it is.  Adds ``n_words`` and ``n_removed``, in place of columns of those names.

    Every window is hashed, but only those that can recur are counted in Spark:

    1. of each window, the anchor, which equal windows share, is compared across
       documents of different content (about one anchor per 20 words);
    2. windows with a shared anchor are grouped by hash, with the smallest
       ``doc_id`` of each;
    3. copies of a whole text take part once, and all but the first lose their words.

    A null text has no words.  Rows with a null ``doc_id`` neither lose nor cause the
    loss of words.  Repeated rows are treated alike.
    """
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marks = stored(arrow_pass(texts, lambda batch: _anchors(batch, width),
                              f"doc_id {id_type}, anchor long, content long"), "anchors")
    count = F.count(F.lit(1)).alias("n")
    pairs = stored(marks.select("doc_id", "content").distinct(), "contents")
    contents = pairs.groupBy("content").agg(F.min("doc_id").alias("first_id"), count)
    shared = marks.groupBy("anchor").agg(F.min("content").alias("a"), F.max("content").alias("b"), count).where("a != b")
    by_text = join_spread(pairs, contents, ["content"])
    firsts = by_text.where("doc_id = first_id").select("doc_id", "content")
    anchors = (join_spread(marks, shared.select("anchor", "n"), ["anchor"]).join(firsts, ["doc_id", "content"])
               .groupBy("doc_id", "content").agg(F.collect_set("anchor").alias("anchors")))
    windows = stored(arrow_pass(texts.join(anchors, "doc_id"), lambda batch: _shared_windows(batch, width),
                                f"doc_id {id_type}, content long, start int, window long"), "windows")
    recurring = (windows.groupBy("window").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), count)
                 .where("first_id < last_id").drop("last_id"))
    repeats = (join_spread(windows, recurring, ["window"]).where("doc_id > first_id")
               .groupBy("doc_id", "content").agg(F.collect_set("start").alias("starts")))
    # A later copy of a whole text loses all words, which an empty list stands for.
    copies = (by_text.where("doc_id > first_id")
              .select("doc_id", "content", F.array().cast("array<int>").alias("starts")))
    by_doc = (repeats.unionByName(copies).groupBy("doc_id")
              .agg(F.collect_list(F.struct("content", "starts")).alias("repeats")))
    return keeping_columns(docs, lambda own: arrow_pass(
        own.join(by_doc, "doc_id", "left"), lambda batch: _remove(batch, width),
        "text string, n_words long, n_removed long", keep=True), "n_words", "n_removed")
