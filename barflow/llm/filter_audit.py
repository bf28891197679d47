"""How quality filters interact: what each removes at every place of every order.

Documents are counted once by the set of filters that they fail.  One walk over those
counts visits every set of active filters in Gray-code order, so each step switches a
single filter and adjusts the survivors by the few counts that it touches.  The
figures of any order of filters are differences of the stored states.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from math import factorial
from operator import or_

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import stored
from barflow.session import ship_package

STEP_COLUMNS = "filter_order string, step int, kept long, removed long, redundant long, unique_fails long"


def text_failures(docs: DataFrame, keep: Sequence[str] = (), min_words: int = 200, min_distinct_percent: int = 50,
                  max_capital_percent: int = 3, symbols: str = "#$%&*|") -> DataFrame:
    """Which of five filters every document of ``docs`` fails, with its ``doc_id`` and the columns ``keep``.

    ``A``: under ``min_words`` words.  ``B``: too few different words.  ``C``: too many
    capitals A-Z.  ``D``: holds one of ``symbols``.  ``E``: its text is identical to that
    of a document with a smaller ``doc_id``.  A null text is empty.  Every row counts as a
    document; one without ``doc_id`` never fails ``E``.
    """
    text, words = F.col("__text"), F.col("__words")
    rows = docs.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("__text"))
    rows = rows.withColumn("__words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""))
    rows = stored(rows.select(
        "doc_id", *keep, F.sha2(text, 256).alias("__digest"),
        (F.size(words) < min_words).alias("A"),
        (100 * F.size(F.array_distinct(words)).cast("long") < min_distinct_percent * F.size(words)).alias("B"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > max_capital_percent * F.length(text)).alias("C"),
        reduce(or_, [F.contains(text, F.lit(s)) for s in symbols]).alias("D")), "failures")
    # One row per text, so equal texts never meet in a task: they are told apart by their ids.
    first = rows.groupBy("__digest").agg(F.min("doc_id").alias("doc_id")).withColumn("__first", F.lit(True))
    return (rows.join(first, ["doc_id", "__digest"], "left")
            .withColumn("E", F.col("doc_id").isNotNull() & F.col("__first").isNull())
            .drop("__digest", "__first"))


def subset_survivors(cells: dict[int, np.ndarray], n_filters: int) -> list[np.ndarray]:
    """What survives each set of active filters.

    ``cells`` maps a set of failed filters (as bits) to its tallies.  The list has the
    survivors' tallies at the index that has the active filters' bits.
    """
    failing = dict.fromkeys(cells, 0)
    left = sum(cells.values(), start=np.zeros_like(next(iter(cells.values()))))
    states, active = [left] * (1 << n_filters), 0
    for k in range(1, 1 << n_filters):
        switched = k & -k
        active ^= switched
        change = 1 if active & switched else -1
        for mask in cells:
            if mask & switched:
                failing[mask] += change
                if failing[mask] == (change > 0):  # the first active filter to remove it, or none is left
                    left = left - change * cells[mask]
        states[active] = left
    return states


def order_steps(cells: dict[int, np.ndarray], filters: Sequence[str]) -> list[tuple]:
    """A row for every order of ``filters`` and step: see :func:`audit_filters`."""
    n = len(filters)
    states = subset_survivors(cells, n)
    failed = [sum(int(t[0]) for mask, t in cells.items() if mask >> f & 1) for f in range(n)]
    alone = [int(cells[1 << f][0]) if 1 << f in cells else 0 for f in range(n)]
    shares = [sum(factorial(s.bit_count()) * factorial(n - 1 - s.bit_count()) * int(states[s][0] - states[s | 1 << f][0])
                  for s in range(1 << n) if not s >> f & 1) for f in range(n)]
    rows = []
    for order in permutations(range(n)):
        name, active = "".join(filters[f] for f in order), 0
        for step, f in enumerate(order, 1):
            lost = states[active] - states[active | 1 << f]
            active |= 1 << f
            rows.append((name, step, int(states[active][0]), int(lost[0]), failed[f] - int(lost[0]), alone[f],
                         *map(int, lost[1:]), shares[f]))
    return rows


def audit_filters(failures: DataFrame, filters: Sequence[str], part: str, tallies: Sequence[str] = ()) -> DataFrame:
    """What each filter does at every step of every order, for each value of ``part``.

    ``failures`` has one row per document with a boolean column per filter (true: it
    fails; null: it passes) and one per tally.  A null ``part`` counts as an empty string.
    Result columns: ``part``, ``filter_order`` (the filters' names joined), ``step`` from 1,
    the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing this
    filter, removed earlier), ``unique_fails`` (failing this filter only), ``<tally>_lost``
    (removed here with the tally true) and ``shapley`` (removed by this filter, summed over
    all orders).  An empty table gives no rows.  All orders are listed, so keep to a few filters.
    """
    ship_package(failures.sparkSession)
    mask = sum((F.coalesce(F.col(f), F.lit(False)).cast("int") * (1 << k) for k, f in enumerate(filters)), F.lit(0))
    cells = failures.groupBy(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(t)).alias(f"n_{t}") for t in tallies])
    schema = ", ".join(["part string", STEP_COLUMNS, *[f"{t}_lost long" for t in tallies], "shapley long"])
    names, counted = list(filters), ["n", *[f"n_{t}" for t in tallies]]

    def steps(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = dict(zip(group["mask"].tolist(), group[counted].to_numpy(dtype=np.int64)))
        rows = [(key[0], *row) for row in order_steps(found, names)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    # A part has one row per set of failed filters by now, however many documents it has.
    return cells.groupBy("part").applyInPandas(steps, schema)
