"""Shared steps of the corpus operators: Arrow passes, stored tables and distributed ranks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barflow.session import new_work_dir, ship_package
from barflow.llm.words import CHUNK_BYTES, chunks

# A key is frequent if it has more than one in this many of all rows; so there are fewer such keys than this.
FREQUENT = 1000


def arrow_pass(df: DataFrame, step: Callable[[pa.RecordBatch], dict[str, pa.Array]], schema: str,
               keep: bool = False, texts: bool = True, max_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Run ``step`` on record batches of ``df`` and return the columns of ``schema`` it makes.

    With ``texts``, batches are cut so that their ``text`` column stays under ``max_bytes``.

    With ``keep``, ``step`` returns one value per input row and the input's columns
    stay; an input column with the name of a new one is replaced.
    """
    ship_package(df.sparkSession)
    made = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = [f.name for f in made]
    kept_fields = [f for f in df.schema if keep and f.name.lower() not in {n.lower() for n in names}]
    kept_names = [f.name for f in kept_fields]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, max_bytes=max_bytes) if texts else batches:
            new = step(part)
            yield pa.RecordBatch.from_pydict({**{n: part.column(n) for n in kept_names}, **{n: new[n] for n in names}})
        # The worker serves other tasks next; what this one has freed goes back to the machine.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, T.StructType([*kept_fields, *made]))


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """Apply ``step`` and return the columns of ``docs`` in their order, then those ``added``.

    Inside ``step`` the columns other than ``doc_id`` and ``text`` have neutral names,
    so none can clash with a column that it makes.  A column of ``docs`` with the name
    of an added one is replaced.
    """
    inner = [c if c in ("doc_id", "text") else f"__column{k}" for k, c in enumerate(docs.columns)]
    done = step(docs.toDF(*inner))
    taken = {a.lower() for a in added}
    return done.select(*[done[k].alias(c) for k, c in zip(inner, docs.columns) if c.lower() not in taken], *added)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the cluster's shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``groups``, one row per key, so that no task has to take in a large group whole.

    ``groups`` also has the number ``n`` of each key's rows, which is left out of the
    result.  Keys that are :data:`FREQUENT` by it are broadcast, as their number is
    bounded, and their rows stay where they are.  Only the rows of other keys are
    shuffled.  ``how`` is ``inner`` or ``left``.
    """
    groups = stored(groups, "groups")
    total = groups.agg(F.sum("n")).first()[0] or 0
    frequent = F.broadcast(groups.where(F.col("n") * FREQUENT > total).drop("n"))
    others = groups.where(F.col("n") * FREQUENT <= total).drop("n")
    rest = rows.join(frequent.select(*keys), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(rest.join(others, keys, how))


def parallelism(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_rank(df: DataFrame, keys: list[str], order: list[str | Column], name: str,
              spread_by: list[str]) -> DataFrame:
    """Number the rows of each group of ``keys`` from 0 without gaps.

    A group is cut into parts by a hash of ``spread_by``, so that no task holds a
    whole group; each part continues where the parts before it end.  ``order``
    must tell all rows of a part apart for the numbers to be repeatable.
    """
    part = "__part"
    df = df.withColumn(part, F.pmod(F.xxhash64(*spread_by), F.lit(parallelism(df))).cast("int"))
    counts = df.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*keys, part, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*keys, part).orderBy(*order)
    return (df.withColumn("__at", F.row_number().over(within) - 1)
            .join(counts, [*keys, part])
            .withColumn(name, F.col("__before") + F.col("__at"))
            .drop(part, "__at", "__before"))
