"""Boilerplate lines that recur across documents, found with a fixed-depth tree of line templates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import arrow_pass, join_spread, keeping_columns, stored
from barflow.llm.words import ALPHANUMERIC, NOT_SPACE, sequence_hashes, split

DIGITS = np.zeros(256, dtype=bool)
DIGITS[0x30:0x3A] = True
VARIABLE = np.uint64(1)
# Words that tell one document's longest line from another's.
OPENING = 4
# Longer lines are compared by this many runs of words.
MAX_FIELDS = 16


def _longest_other(doc: np.ndarray, size: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """For every line, the opening of its document's longest line besides itself, or 0 if it has no other."""
    order = np.lexsort((size, doc))
    last = np.searchsorted(doc, doc, side="right") - 1
    longest, second = order[last], order[np.maximum(last - 1, 0)]
    own = longest == np.arange(len(doc))
    alone = own & ((doc[second] != doc) | (last == 0))
    return np.where(alone, np.uint64(0), opening[np.where(own, second, longest)])


def _fields(value: np.ndarray, sign: np.ndarray, first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of ``n`` words from ``first`` as at most :data:`MAX_FIELDS` fields each, and their two places in the tree.

    A field is a word or, in longer lines, a run of words; a word that is only a ``sign``
    becomes 0, as it says nothing about the line.  Returns the fields' hashes,
    where each line's fields begin, and the hashes of the leading and trailing quarter.
    """
    count = np.minimum(n, MAX_FIELDS)
    begin = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1], count)
    base, size, fields = (np.repeat(x, count) for x in (first, n, count))
    runs = np.stack([base + at * size // fields, base + (at + 1) * size // fields], axis=1).ravel()
    quarter = -(-count // 4)
    head = np.stack([first, first + quarter * n // count], axis=1).ravel()
    tail = np.stack([first + (count - quarter) * n // count, first + n], axis=1).ravel()
    length = n.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def hashes(bounds: np.ndarray) -> np.ndarray:
        return sequence_hashes(value, bounds)[0::2] if len(bounds) else np.zeros(0, dtype=np.uint64)

    signs = (size == fields) & sign[runs[0::2]]
    return np.where(signs, 0, hashes(runs) >> np.uint64(32)).astype(np.uint32), begin, hashes(head) ^ length, ~(hashes(tail) ^ length)


def _templates(batch: pa.RecordBatch, min_words: int, literal: float) -> dict[str, pa.Array]:
    """The path of every line with a word through the template tree; ``words`` counts up to ``min_words``."""
    words = split(batch.column("text"), NOT_SPACE)
    newline = np.flatnonzero(words.data == 0x0A)  # one ends every line, the last one included
    first = np.searchsorted(words.start, np.concatenate([[0], newline + 1]))
    n = np.diff(first)
    # A word with a digit is a variable field wherever it stands.
    digits, letters = (np.concatenate([[0], np.cumsum(kind[words.data])]) for kind in (DIGITS, ALPHANUMERIC))
    variable = digits[words.end] > digits[words.start]
    sign = letters[words.end] == letters[words.start]
    # A line that is mostly numbers and signs, as in a table, has too little else to go by.
    n_open = np.diff(np.concatenate([[0], np.cumsum(variable | sign)])[first])
    variable &= ~np.repeat(2 * n_open > n, n)
    value = np.where(variable, VARIABLE, words.value)
    # Of a longer line, the leading words are kept and the rest is taken as variable.
    kept = np.where(n < 2 * min_words, n, np.ceil(literal * n).astype(np.int64))
    doc = np.searchsorted(words.text_bounds, newline, side="right") - 1
    lines_before = np.searchsorted(newline, words.text_bounds[:-1])
    line = np.arange(len(newline)) - lines_before[doc]
    n_lines = np.bincount(doc, minlength=batch.num_rows)[doc]
    leading = np.stack([first[:-1], first[:-1] + kept], axis=1).ravel()
    path = sequence_hashes(value, leading)[0::2] if len(n) else np.zeros(0, dtype=np.uint64)
    path = path ^ (n.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    size = np.diff(newline, prepend=-1)
    # Near copies mostly share these words, even where others differ.
    opening = np.stack([first[:-1], first[:-1] + np.minimum(n, OPENING)], axis=1).ravel()
    opening = sequence_hashes(value, opening)[0::2] if len(n) else path
    other = _longest_other(doc, size, opening).view(np.int64)
    k = np.flatnonzero(n)
    doc, line, path, n_lines, other = doc[k], line[k], path[k], n_lines[k], other[k]
    # A document counts once for a template, by the first of its lines.
    _, first_line, back = np.unique(np.stack([doc.astype(np.uint64), path]), axis=1, return_index=True, return_inverse=True)
    first_line = first_line[back.ravel()]
    long = np.flatnonzero(n[k] >= min_words)
    fields, begin, head, tail = _fields(value, sign, first[:-1][k][long], n[k][long])
    counts = np.zeros(len(k) + 1, dtype=np.int64)
    counts[long + 1] = np.diff(begin)
    leaves = np.zeros((2, len(k)), dtype=np.uint64)
    leaves[:, long] = head, tail
    return {"doc_id": batch.column("doc_id").take(pa.array(doc)), "line": pa.array(line, pa.int32()),
            "template": pa.array(path.view(np.int64)), "layout": pa.array(n_lines << 32 | line[first_line]),
            "other": pa.array(other[first_line]), "words": pa.array(np.minimum(n[k], min_words), pa.int32()),
            "head": pa.array(leaves[0].view(np.int64)), "tail": pa.array(leaves[1].view(np.int64)),
            "fields": pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(fields.view(np.int32)))}


def _varied_templates(lines: DataFrame, min_layouts: int, min_words: int, least_fixed: float) -> DataFrame:
    """Lines that differ in some words only, with the template they share: ``doc_id``, ``line``, ``template``, ``layout``, ``other``.

    A leaf of the tree holds lines of one length with an equal first (or last) quarter.
    Words are counted by place over the leaf's different lines.  A word found in a
    quarter of them is part of a template, and places with many different words are
    variable.  Of a line, the share ``least_fixed`` must be such words.
    """
    long = lines.where(F.col("words") == min_words).withColumn("leaf", F.explode(F.array("head", "tail"))).drop("head", "tail", "words")
    sizes = (long.groupBy("leaf", "template").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("leaf").agg(F.count(F.lit(1)).alias("different"), F.sum("n").alias("n")).where(F.col("different") >= min_layouts))
    leaves = stored(join_spread(long, sizes, ["leaf"]), "leaves")
    different = leaves.groupBy("leaf", "template").agg(F.first("fields").alias("fields"), F.first("different").alias("different"))
    words = (different.select("leaf", "different", F.posexplode("fields").alias("place", "word"))
             .groupBy("leaf", "place", "word").agg(F.count(F.lit(1)).alias("lines"), F.first("different").alias("different")))
    # At most four words reach a quarter at each place, so a leaf's list is short.
    fixed = (words.where((F.col("lines") >= 3) & (4 * F.col("lines") >= F.col("different")))
             .groupBy("leaf").agg(F.collect_set(F.struct("place", "word")).alias("fixed")))
    fixed = fixed.join(leaves.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")), "leaf")
    known = join_spread(leaves.drop("template", "different"), fixed, ["leaf"])
    kept = F.transform("fields", lambda word, place: F.when(
        F.array_contains("fixed", F.struct(place.alias("place"), word.alias("word"))) & (word != 0), word))
    general = known.withColumn("kept", kept).where(
        F.size(F.array_compact("kept")) >= F.lit(least_fixed) * F.size("kept"))
    return general.select("doc_id", "line", F.xxhash64("leaf", F.transform("kept", lambda w: F.coalesce(w, F.lit(0)))).alias("template"),
                          "layout", "other")


def _without_lines(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    texts, dropped = [], []
    for text, lines in zip(batch.column("text").to_pylist(), batch.column("lines").to_pylist()):
        if lines:
            gone = set(lines)
            text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
        texts.append(text)
        dropped.append(len(lines or ()))
    return {"text": pa.array(texts, pa.string()), "n_dropped_lines": pa.array(dropped, pa.int64())}


def _recurring(lines: DataFrame, min_layouts: int, min_words: int) -> DataFrame:
    """Templates found in different documents, with their number of lines ``n``."""
    layouts = (lines.groupBy("template", "words", "layout", "other").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("template", "words", "layout").agg(F.count(F.lit(1)).alias("apart"), F.sum("n").alias("n")))
    found = layouts.groupBy("template", "words").agg(
        F.count(F.lit(1)).alias("layouts"), F.sum("apart").alias("apart"), F.sum("n").alias("n"))
    found = found.where((F.col("apart") >= F.when(F.col("words") < min_words, 2 * min_layouts).otherwise(min_layouts))
                        & ((F.col("layouts") >= min_layouts) | (2 * F.col("apart") >= F.col("n"))))
    # A single word is a notice if it has its place, counted from the start or the end.
    from_start = F.col("layout").bitwiseAND(0xFFFFFFFF)
    places = (layouts.where("words = 1").select("template", "apart", F.explode(F.array(
        from_start, from_start - F.shiftright("layout", 32))).alias("place"))
        .groupBy("template", "place").agg(F.sum("apart").alias("there")).groupBy("template").agg(F.max("there").alias("there")))
    return (found.join(places, "template", "left").where((F.col("words") > 1) | (2 * F.col("there") >= F.col("apart")))
            .select("template", "n"))


def drop_recurring_lines(docs: DataFrame, min_layouts: int = 5, min_words: int = 5, literal: float = 0.75,
                         least_fixed: float = 0.7) -> DataFrame:
    """Drop lines whose template recurs across documents, and add ``n_dropped_lines``.

    The template tree has a fixed depth: a line goes by its number of words, then by
    its leading words, and ends in a template.  Words with a digit are variable
    fields, unless the line is mostly numbers and signs, as rows of tables are.  Lines of twice ``min_words`` or more keep the leading share ``literal``
    of their words, and the rest is variable as well.  Lines that still differ, by a
    name for instance, meet by length and first or last quarter; there the places that
    hold many different words become variable too, if the share ``least_fixed`` of the
    line stays, see :func:`_varied_templates`.

    A template recurs if it is found in ``min_layouts`` different layouts: number of
    lines in the document and first position among them.  It also recurs if it always
    stands at the same place, but in that many documents whose longest other lines begin
    differently, and these are at least half of all.  Whole copies of a document share
    layout and longest line, and near copies mostly do, so their lines stay for a later
    step that compares documents.

    Lines under ``min_words`` must agree in all words but numbers, and be found in twice
    as many different documents, as they may recur by chance.  A single word must also
    stand at one place, from the start or the end, in half of them.

    A null text has no lines, and a text whose lines all recur becomes empty.  Rows
    with a null ``doc_id`` stay as they are.  Of rows that share a ``doc_id`` all
    lose the lines, by number, that recur in any of them.  A column named
    ``n_dropped_lines`` is replaced.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = stored(arrow_pass(
        docs.select("doc_id", "text").where("doc_id is not null"), lambda batch: _templates(batch, min_words, literal),
        f"doc_id {id_type}, line int, template long, layout long, other long, words int, head long, "
        "tail long, fields array<int>"), "lines")
    exact = join_spread(lines.select("doc_id", "line", "template"), _recurring(lines, min_layouts, min_words), ["template"])
    varied = stored(_varied_templates(lines, min_layouts, min_words, least_fixed), "varied")
    # A document counts once for a template here too, by the first of its lines.
    once = varied.groupBy("doc_id", "template").agg(F.min(F.struct("layout", "other")).alias("at")).select(
        "template", "at.*", F.lit(min_words).alias("words"))
    varied = join_spread(varied.select("doc_id", "line", "template"), _recurring(once, min_layouts, min_words), ["template"])
    by_doc = exact.unionByName(varied).groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    return keeping_columns(docs, lambda own: arrow_pass(
        own.join(by_doc, "doc_id", "left"), _without_lines, "text string, n_dropped_lines long", keep=True),
        "n_dropped_lines")
