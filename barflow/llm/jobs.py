"""Corpus jobs over a folder of tables: each takes ``(spark, tables)`` and returns a DataFrame.

``tables`` holds ``documents.parquet`` (``doc_id``, ``text``, ...),
``benchmark.parquet`` (``item_id``, ``text``), ``pages.parquet`` (``page_id``, ``url``,
``html``), ``embeddings.parquet`` (``vec_id``, ``embedding``, ``label``) and
``labels.parquet`` (``doc_id``, ``quality``, ``toxic``).  Tokenizer files are looked for in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm import (decontamination, divergence, filter_audit, lines, near_duplicates, near_vectors, packing,
                         quality, secrets, sharding, substrings, token_files, warc)
from barflow.session import new_work_dir


def _table(spark: SparkSession, tables: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet").select(*columns)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return _table(spark, tables, "documents", "doc_id", "text")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return near_duplicates.group_near_duplicates(_documents(spark, tables), shingle_words=4, max_distance=4)


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Suspected secrets of every document: counts by shape, all spans, and a digest of those of known shape."""
    found = secrets.find_secrets(_documents(spark, tables))
    known = F.filter("secrets", lambda s: s["rank"] < len(secrets.SHAPES))

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind, *_ in secrets.SHAPES],
                        F.sha2(secrets.span_text(known), 256).alias("base_sha256"),
                        secrets.span_text(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"), max_tokens=2048)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = decontamination.find_benchmark_passages(
        _documents(spark, tables), _table(spark, tables, "benchmark", "item_id", "text"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to WARC archives and describe every record read back from them."""
    path = new_work_dir(spark, "warc")
    warc.write_warc(_table(spark, tables, "pages", "page_id", "url", "html"), path, revisit_bytes=1000)
    records = warc.read_warc(spark, path)

    def page(column):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    # A stored payload is measured itself; a revisit's headers describe the one it stands for.
    full = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(full, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses to passages of 50 words that an earlier document holds."""
    kept = substrings.drop_repeated_passages(_documents(spark, tables), width=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, copies together."""
    dealt = sharding.assign_shards(_documents(spark, tables), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def texts_without_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return lines.drop_recurring_lines(_documents(spark, tables))


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to Arrow files and describe every document read back from them."""
    files = token_files.write_token_files(
        _documents(spark, tables), new_work_dir(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge_quality(_documents(spark, tables)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat",
        "base_failed", "kept")


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove in each language, at every step of all their orders.

    A document with several rows in ``labels`` counts as good or toxic if any of them says so.
    """
    docs = _table(spark, tables, "documents", "doc_id", "text", "lang")
    labels = _table(spark, tables, "labels", "doc_id", "quality", "toxic").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = filter_audit.text_failures(docs, ["lang"]).join(labels, "doc_id", "left")
    return filter_audit.audit_filters(failures, ["A", "B", "C", "D", "E"], "lang", ["good", "toxic"])


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far the sources of each language differ from each other, and the terms that set each apart."""
    return divergence.audit_sources(_table(spark, tables, "documents", "lang", "source", "text"), min_docs=3, top_terms=200)


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's number of near duplicates with the same label, and its group."""
    return near_vectors.group_near_vectors(_table(spark, tables, "embeddings", "vec_id", "embedding", "label"), least=0.93)
