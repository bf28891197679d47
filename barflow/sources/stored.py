"""Writing result tables so that a replayed batch adds nothing.

Parquet tables are partitioned by ``batch_id``: a batch is written into its
own partition folder with overwrite, so writing it again replaces it.  A JDBC
table has no such folder; there the rows already stored under the batch id
are read back (the id filter reaches the database) and only missing rows are
appended, because a failed append may have committed some partitions.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of its own file system; a failure to answer raises."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def append_batch_parquet(df: DataFrame, location: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of the Parquet table at ``location``."""
    df.drop("batch_id").write.mode("overwrite").parquet(os.path.join(location, f"batch_id={int(batch_id)}"))


def append_batch_jdbc(df: DataFrame, url: str, table: str, batch_id: int, key: list[str],
                      options: dict | None = None) -> None:
    """Append batch ``batch_id`` to a database table, skipping rows already there.

    ``key`` identifies a row within a batch.  Strings are declared VARCHAR so
    the database can compare them (and the lookups' equality filter works).
    """
    spark = df.sparkSession
    opts = dict(options or {})
    rows = df.drop("batch_id").select(F.lit(int(batch_id)).cast("bigint").alias("batch_id"), *df.drop("batch_id").columns)
    try:
        stored = (
            spark.read.format("jdbc").options(url=url, dbtable=table, **opts).load()
            .where(F.col("batch_id") == F.lit(int(batch_id)))
            .select(*key)
        )
        rows = rows.join(stored, key, "left_anti")
        exists = True
    except Exception:  # the table does not exist yet
        exists = False
    writer = rows.write.format("jdbc").options(url=url, dbtable=table, **opts)
    if not exists:
        str_cols = [f.name for f in rows.schema.fields if f.dataType.simpleString() == "string"]
        if str_cols:
            writer = writer.option("createTableColumnTypes", ", ".join(f"{c} VARCHAR(255)" for c in str_cols))
    writer.mode("append").save()


def read_batches(spark: SparkSession, location: str) -> DataFrame:
    """Read a batch-partitioned Parquet table with ``batch_id`` as bigint."""
    df = spark.read.parquet(location)
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def clustered(rows: DataFrame, by: list[str], parts: int | None = None) -> DataFrame:
    """``rows`` in partitions that each hold one range of ``by``, sorted.

    Files written from them can be told apart by their statistics, so a filter on the
    first column reads the few files that hold its value.  Without ``parts``, small
    partitions are merged.
    """
    return rows.repartitionByRange(*([parts] if parts else []), *by).sortWithinPartitions(*by)


def write_table(df: DataFrame, location: str, sort_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table, clustered by ``sort_by`` if given, and return it read back.

    Reading back cuts the lineage: later steps start from the stored files.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (clustered(df, sort_by, parts) if sort_by else df).write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
