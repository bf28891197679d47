"""How far the sources of each language differ in their vocabulary, in exact integers.

Terms are counted once per source.  A term's price in a source depends only on its
count there, so terms with equal counts are told apart by nothing else: a one-hot
column for every (source, price level) turns a block of terms into a matrix whose
product with its own transpose holds the joint table of every pair of sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.tables import arrow_pass, stored
from barflow.llm.words import split
from barflow.session import ship_package

# Terms are runs of ASCII letters and of anything beyond ASCII.
TERM_BYTES = np.zeros(256, dtype=bool)
TERM_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
UNIT = 1_000_000_000  # prices are shares of this many parts, plus one
TILE_COLUMNS = 1024  # one-hot columns multiplied at a time
TILE_TERMS = 2048
BLOCK_CELLS = 2_000_000  # terms x sources in one task
COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(part: pa.RecordBatch) -> dict[str, pa.Array]:
    """Occurrences and documents of every term in each (lang, source) group of a batch."""
    key = pc.binary_join_element_wise(pc.binary_length(part["lang"]).cast("string"), part["lang"], part["source"], ":")
    codes = pc.dictionary_encode(key).indices.to_numpy(zero_copy_only=False)
    order = np.argsort(codes, kind="stable")
    texts = part["text"].take(pa.array(order))
    words = split(texts, TERM_BYTES, lower=True)
    if not len(words.start):
        return {name: pa.array([], kind) for name, kind in (
            ("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64()))}
    # Documents stand in order of their groups, so a stable sort by term leaves groups and documents in runs.
    by_term = np.argsort(words.value, kind="stable")
    value, doc = words.value[by_term], words.doc[by_term]
    group = codes[order][doc]
    new_term = np.concatenate([[True], (value[1:] != value[:-1]) | (group[1:] != group[:-1])])
    new_doc = new_term | np.concatenate([[True], doc[1:] != doc[:-1]])
    first = np.flatnonzero(new_term)
    start, end = words.start[by_term[first]], words.end[by_term[first]]
    bounds = np.concatenate([[0], np.cumsum(end - start)])
    letters = words.data[np.repeat(start - bounds[:-1], end - start) + np.arange(bounds[-1])]
    terms = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(first), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)])
    row = pa.array(order[doc[first]])
    return {"lang": part["lang"].take(row), "source": part["source"].take(row),
            "term": terms.cast(pa.large_string()).cast(pa.string()),
            "n": pa.array(np.diff(np.append(first, len(value)))), "docs": pa.array(np.add.reduceat(new_doc.astype(np.int64), first))}


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of every term in each group of ``lang`` and ``source``.

    A term is a run of ASCII letters and characters beyond ASCII, with A-Z in lower case.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Every batch hands on a row per term and group, so frequent terms are summed before the shuffle.
    return (arrow_pass(rows, _count_terms, COUNTS).groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def term_price(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + 1) / (total + terms))`` without rounding or overflow."""
    scaled = F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20,0)"))


def joint_values(levels: np.ndarray) -> np.ndarray:
    """The divergence of every pair of sources, summed over a block of terms.

    ``levels`` holds the price of each term (row) in each source (column).  The result's
    cell ``[g, h]`` is the sum of ``(p - q) * (p - q) // q`` for ``p`` of ``g`` and ``q`` of ``h``.
    """
    n, sources = levels.shape
    # Terms of like frequency share price levels, so that a tile of many terms needs few columns.
    levels = levels[np.argsort(levels.sum(axis=1), kind="stable")]
    total, at = np.zeros((sources, sources), dtype=np.int64), 0
    while at < n:
        size = min(n - at, TILE_TERMS)
        while size > 16:
            changes = np.diff(np.sort(levels[at:at + size], axis=0), axis=0) != 0
            if changes.sum() + sources <= max(TILE_COLUMNS, 2 * sources):
                break
            size = (size + 1) // 2
        tile = levels[at:at + size]
        at += size
        found = [np.unique(tile[:, g], return_inverse=True) for g in range(sources)]
        first = np.concatenate([[0], np.cumsum([len(p) for p, _ in found])])
        price = np.concatenate([p for p, _ in found])
        hot = np.zeros((size, first[-1]), dtype=np.float32)  # sums of up to TILE_TERMS ones are exact
        for g, (_, level) in enumerate(found):
            hot[np.arange(size), first[g] + level] = 1
        # Stripes of whole sources keep each joint table block small.
        low = 0
        while low < sources:
            high = max(low + 1, int(np.searchsorted(first, first[low] + TILE_COLUMNS, side="right")) - 1)
            rows = slice(first[low], first[high])
            joint = (hot[:, rows].T @ hot).astype(np.int64)
            gap = price[rows, None] - price[None, :]
            joint *= gap * gap // price[None, :]
            total[low:high] += np.add.reduceat(np.add.reduceat(joint, first[:-1], axis=1), first[low:high] - first[low], axis=0)
            low = high
    return total


def source_pairs(prices: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value`` for all ordered pairs of a language's sources.

    ``prices`` has the price ``p`` of each kept ``term`` that occurs in a source, and
    ``sources`` each source's price ``floor`` of terms that do not occur in it.  ``blocks``
    of either is the number of tasks that a language's terms are dealt to by their hash.
    """
    ship_package(prices.sparkSession)
    terms = prices.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term", "p")
    sources = sources.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "floor")

    def priced(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        names = sources["source"].to_numpy()
        order = np.argsort(names.astype(str), kind="stable")
        names, floor = names[order], sources["floor"].to_numpy(dtype=np.int64)[order]
        term, known = pd.factorize(terms["term"])
        levels = np.tile(floor, (len(known), 1))
        levels[term, pd.Index(names).get_indexer(terms["source"])] = terms["p"]
        value = joint_values(levels)
        g, h = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": key[0], "source": names[g], "item": names[h], "value": value[g, h]})

    parts = terms.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(
        priced, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank what sets each source apart from its language and from its other sources.

    ``docs`` has ``lang``, ``source`` and ``text``; nulls count as empty strings.  A
    language's vocabulary is the terms in at least ``min_docs`` of its documents (rows).
    The price of a term is its smoothed share of the vocabulary's occurrences, in parts of
    :data:`UNIT`.  Result, for each ``lang`` and ``source``: ``part`` ``pair`` has every
    other source as ``item`` and the divergence from it as ``value``; ``part`` ``term`` has
    the ``top_terms`` terms that are dearer there than in the whole language.  ``rank``
    counts from 1 by falling value, ties in order of ``item``.  An empty table gives no rows.
    """
    groups = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    counts = stored(count_terms(docs), "terms")
    vocabulary = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
                        .where(F.col("docs") >= min_docs).drop("docs"), "vocabulary")
    kept = counts.drop("docs").join(vocabulary, ["lang", "term"])
    languages = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources")).join(
        vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all_n").alias("all_total")), "lang", "left")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = groups.join(totals, ["lang", "source"], "left").join(languages, "lang").fillna(0, ["total", "terms", "all_total"])
    absent = F.when(F.col("terms") > 0, term_price(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    cells = F.col("terms").cast("double") * F.col("n_sources")
    sources = stored(sources.withColumns({"floor": absent, "blocks": F.ceil(cells / BLOCK_CELLS).cast("int") + 1}), "sources")
    kept = stored(kept.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "blocks", term_price(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        term_price(F.col("all_n"), F.col("all_total"), F.col("terms")).alias("q")), "prices")
    pairs = source_pairs(kept, sources)
    gap = F.col("p") - F.col("q")
    terms = kept.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                       F.call_function("div", gap * gap, F.col("q")).alias("value"))
    place = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.withColumn("rank", F.row_number().over(place)).withColumn("part", F.lit(name))
              for name, rows in (("pair", pairs), ("term", terms))]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)).select(
        "lang", "source", "part", "item", "value", "rank")
