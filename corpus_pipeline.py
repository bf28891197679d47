"""From raw documents to packed training sequences.

``run(spark, tables)`` applies the stages to ``documents.parquet``.  Each stage
works on what the one before it kept, read back from a stored table, so that a lost
executor costs a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.decontamination import drop_contaminated
from barflow.llm.jobs import tokenizer_file
from barflow.llm.lines import drop_recurring_lines
from barflow.llm.near_duplicates import drop_near_duplicates
from barflow.llm.packing import pack_documents
from barflow.llm.quality import drop_low_quality
from barflow.llm.tables import stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Reject documents that are very short or repeat themselves."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop boilerplate lines; ``n_chars``, where present, follows the new text."""
    clean = drop_recurring_lines(docs).select(*[f"`{c}`" for c in docs.columns])
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def near_dedup(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens, with their ids, into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), max_tokens=2048, with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of ``documents.parquet`` below ``tables``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
