"""Quality rules: text measures and repeated passages found with suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.suffixes import longest_repeats
from barflow.llm.tables import arrow_pass, keeping_columns
from barflow.llm.words import NOT_SPACE, covered, split

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, longest_repeat long")


def _measure(batch: pa.RecordBatch, window: int) -> dict[str, pa.Array]:
    words = split(batch.column("text"))
    n_docs, data = batch.num_rows, words.data
    # Each text ends in the newline that the buffer adds; running counts give sums per text.
    bounds = words.text_bounds

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    repeats = longest_repeats(words, window)
    starts = np.flatnonzero(repeats)
    inside = np.concatenate([[0], np.cumsum(covered(starts, repeats[starts], len(repeats)))])
    longest = np.zeros(n_docs, dtype=np.int64)
    np.maximum.at(longest, words.doc[starts], repeats[starts])
    dup_lines = []
    raw = data.tobytes()
    for a, b in zip(bounds[:-1], bounds[1:]):
        lines = [x for x in raw[a:b - 1].split(b"\n") if x.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    return {
        "n_words": pa.array(words.counts), "word_chars": pa.array(per_text(NOT_SPACE[data] & ((data & 0xC0) != 0x80))),
        "n_symbols": pa.array(per_text(SYMBOLS[data])), "n_dup_lines": pa.array(dup_lines, pa.int64()),
        "n_repeat_words": pa.array(inside[words.first[1:]] - inside[words.first[:-1]]), "longest_repeat": pa.array(longest),
    }


def measure_quality(docs: DataFrame, window: int = 8) -> DataFrame:
    """Add text measures to every document.

    * ``n_words``, ``word_chars``: words (runs without white space) and their characters
    * ``n_symbols``: characters of ``#*$%&|<>``
    * ``n_dup_lines``: non-blank lines equal to an earlier line
    * ``n_repeat_words``: words inside a passage of ``window`` or more words that the text repeats
    * ``longest_repeat``: words of the longest repeated passage, which may overlap itself

    A null text counts as empty, with every measure 0.  Each document is measured
    where it is read, so nothing is shuffled; a column with the name of a measure
    is replaced by it.
    """
    return arrow_pass(docs, lambda batch: _measure(batch, window), MEASURES, keep=True)


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeated: float = 0.3,
                  max_longest: int = 150, window: int = 8) -> DataFrame:
    """Measure documents and add ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of the
    words in repeated passages.  ``kept``: not failed, and no repeated passage of
    more than ``max_longest`` words.
    """
    # Whole percents keep the comparison in integers.
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > round(100 * max_repeated) * F.col("n_words"))
    return (measure_quality(docs, window)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("longest_repeat") <= max_longest)))


def drop_low_quality(docs: DataFrame, **limits) -> DataFrame:
    """Keep the documents that :func:`judge_quality` keeps, with all their columns."""
    return keeping_columns(docs, lambda own: judge_quality(own, **limits).where("kept"))
