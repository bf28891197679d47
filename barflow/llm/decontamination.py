"""Benchmark passages in a corpus, found by searching suffix arrays of the documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import arrow_pass, keeping_columns, stored
from barflow.llm.words import ALPHANUMERIC, Words, split

BLOCK_BYTES = 16 << 20
MATCH = "array<struct<doc_word:long,n_words:long,item_id:string,item_word:long>>"


@dataclass
class TestSuffixes:
    """The words of a block of test items as numbers, item after item, each followed by a 0."""

    vocabulary: np.ndarray  # word hashes, ascending; word number k + 1 is vocabulary[k]
    words: np.ndarray
    item: np.ndarray  # of each word
    first: np.ndarray  # word of each item
    ids: list[str | None]
    window: np.ndarray  # words of a match for each item

    @classmethod
    def of(cls, ids: list[str | None], texts: list[str | None], window: int) -> TestSuffixes:
        split_items = split(pa.array(texts, pa.large_string()), ALPHANUMERIC, lower=True)
        counts = split_items.counts
        vocabulary = np.unique(split_items.value)
        words = np.insert(np.searchsorted(vocabulary, split_items.value) + 1, split_items.first[1:], 0)
        return cls(vocabulary, words, np.repeat(np.arange(len(ids)), counts + 1),
                   split_items.first[:-1] + np.arange(len(ids)), ids, np.minimum(counts, window))

    def suffixes(self, width: int) -> np.ndarray:
        """Where the suffixes begin that hold a match of items matched at ``width`` words."""
        at = np.flatnonzero((self.words != 0) & (self.window[self.item] == width))
        return at[at + width <= self.first[self.item[at]] + np.bincount(self.item)[self.item[at]] - 1]


def _keys(words: np.ndarray, at: np.ndarray, width: int, before: np.ndarray | int) -> np.ndarray:
    """The first ``width`` word numbers from each place, then ``before``, as byte strings that sort like them."""
    rows = np.empty((len(at), width + 1), dtype=">u4")
    rows[:, :width] = words[at[:, None] + np.arange(width)]
    rows[:, width] = before
    return rows.view(f"S{4 * width + 4}").ravel()


def _before(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The word number before each place, or 0."""
    return np.where(at > 0, words[at - 1], 0)


def search_shard(shard: Words, tests: TestSuffixes) -> np.ndarray:
    """Longest verbatim matches as rows (document word, item word, length), words counted over the shard and the block.

    The shard's suffix array holds the suffixes that begin with enough words known
    to the tests; others match nothing.  Every test suffix is looked up in it by
    binary search, and each match is followed to its last equal word.  Places with equal
    words sort by the word before them, so that only the starts of matches are listed.
    """
    found = [np.zeros((0, 3), dtype=np.int64)]
    number = np.minimum(np.searchsorted(tests.vocabulary, shard.value), max(len(tests.vocabulary) - 1, 0))
    known = tests.vocabulary[number] == shard.value if len(tests.vocabulary) else np.zeros(len(number), dtype=bool)
    # A 0 after every document keeps matches within it.
    words = np.insert(np.where(known, number + 1, 0), shard.first[1:], 0)
    gaps = np.concatenate([[0], np.cumsum(words == 0)])
    for width in np.unique(tests.window[tests.window > 0]).tolist():
        places = np.arange(max(len(words) - width + 1, 0))
        places = places[gaps[width:] == gaps[places]]
        keys = _keys(words, places, width, _before(words, places))
        order = np.argsort(keys, kind="stable")
        array, keys = places[order], keys[order]
        test = tests.suffixes(width)
        own = _before(tests.words, test)
        low = np.searchsorted(keys, _keys(tests.words, test, width, 0))
        high = np.searchsorted(keys, _keys(tests.words, test, width, 0xFFFFFFFF), side="right")
        # A match that also holds one word earlier is part of a longer one, so places after the same word are left out.
        same = _keys(tests.words, test, width, own)
        same_low = np.where(own, np.searchsorted(keys, same), low)
        same_high = np.where(own, np.searchsorted(keys, same, side="right"), low)
        starts = np.stack([low, same_high], axis=1).ravel()
        times = np.stack([same_low, high], axis=1).ravel() - starts
        left = np.repeat(np.repeat(test, 2), times)
        right = array[np.repeat(starts - np.cumsum(times) + times, times) + np.arange(times.sum())]
        length = np.full(len(left), width, dtype=np.int64)
        growing = np.arange(len(left))
        while len(growing):
            a, b = tests.words[left[growing] + length[growing]], words[right[growing] + length[growing]]
            growing = growing[(a == b) & (a != 0)]
            length[growing] += 1
        found.append(np.stack([right, left, length], axis=1))
    rows = np.concatenate(found)
    rows[:, 0] -= np.searchsorted(shard.first[1:] + np.arange(len(shard.first) - 1), rows[:, 0])
    return rows


def _match(batch: pa.RecordBatch, tests: TestSuffixes) -> dict[str, pa.Array]:
    shard = split(batch.column("text"), ALPHANUMERIC, lower=True)
    rows = search_shard(shard, tests)
    rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
    item = tests.item[rows[:, 1]]
    doc = np.searchsorted(shard.first, rows[:, 0], side="right") - 1
    matches = pa.StructArray.from_arrays([
        pa.array(rows[:, 0] - shard.first[doc]), pa.array(rows[:, 2]), pa.array(tests.ids, pa.string()).take(pa.array(item)),
        pa.array(rows[:, 1] - tests.first[item])], ["doc_word", "n_words", "item_id", "item_word"])
    ends = np.searchsorted(rows[:, 0], shard.first)
    return {"n_words": pa.array(shard.counts), "matches": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), matches)}


def _covered_words(matches: Column) -> Column:
    """Words inside any match; ``matches`` are sorted by their first word."""
    def add(done: Column, m: Column) -> Column:
        end = m["doc_word"] + m["n_words"]
        new = F.greatest(F.lit(0).cast("long"), end - F.greatest(done["end"], m["doc_word"]))
        return F.struct(F.greatest(done["end"], end).alias("end"), (done["total"] + new).alias("total"))

    none = F.lit(0).cast("long")
    return F.aggregate(matches, F.struct(none.alias("end"), none.alias("total")), add, lambda done: done["total"])


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add the benchmark passages that each document holds verbatim.

    Words are runs of ASCII letters and digits and of characters beyond ASCII, A-Z
    lower-cased.  A passage is ``window`` or more consecutive words of an item, or
    all words of a shorter one.  New columns:

    * ``n_words``: words of the document
    * ``matches``: the longest matches, each with ``item_id``, its first word in the
      document and in the item, and its length
    * ``n_hit``: words inside any match
    * ``items``: distinct ids of matched items as sorted strings

    Documents are searched where they are read; only the benchmark travels, in
    blocks of at most ``BLOCK_BYTES`` of text (or one item).  Null texts have no
    words.  Repeated items count once; an item with a null id marks words but is not
    listed.  A column with the name of a new one is replaced.
    """
    items = stored(benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct(), "benchmark")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    names = {"n_words", "matches", "n_hit", "items"}
    found = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in names])
    previous = F.array().cast(MATCH)
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        tests = TestSuffixes.of([r["item_id"] for r in rows], [r["text"] for r in rows], window)
        found = found.withColumn("__before", previous)
        found = arrow_pass(found, lambda batch, tests=tests: _match(batch, tests), f"n_words long, matches {MATCH}",
                           keep=True)
        found = found.withColumn("matches", F.concat("__before", "matches")).drop("__before")
        previous = F.col("matches")
    found = found.withColumn("matches", F.array_sort("matches"))
    ids = F.transform("matches", lambda m: m["item_id"])
    return found.withColumn("n_hit", _covered_words(F.col("matches"))).withColumn(
        "items", F.array_sort(F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Remove every document that holds a benchmark passage; the others keep all their columns."""
    return keeping_columns(docs, lambda own: find_benchmark_passages(own, benchmark, window).where("n_hit = 0"))
