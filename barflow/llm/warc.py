"""WARC archives: written by Spark, read by a Python data source that can leave payloads undecoded."""

from __future__ import annotations

import gzip
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from barflow.llm.storage import filesystem
from barflow.session import ship_package

RECORD_END = "\r\n\r\n"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
# Columns of the reader and the header that each one holds.
HEADERS = {
    "record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
    "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest", "payload_bytes": "x-payload-length",
}
ROWS_PER_BATCH, BYTES_PER_BATCH = 1000, 8 << 20


def write_warc(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = 1000) -> None:
    """Write a WARC record for each page (``page_id``, ``url``, ``html``) to compressed files below ``path``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with
    the largest ``page_id`` is stored in full and the others as revisits of it.  A
    null payload is empty, a null url is left out, and line breaks in a url become
    spaces.  Rows that repeat the page stored in full are stored in full, too.  A page
    without an id has an empty record id and is always stored in full.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8"))).withColumn("size", F.octet_length("html"))
    # Only ids and digests are compared; payloads move once, by page.
    long_pages = pages.where(F.col("size") >= revisit_bytes).select("page_id", "digest")
    last = long_pages.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = (long_pages.join(last, "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    records = pages.join(revisits, ["page_id", "digest"], "left")
    full = F.col("refers_to").isNull()
    block = F.when(full, F.concat(F.lit(HTTP_HEADERS), "html")).otherwise(F.lit(HTTP_HEADERS))
    def line(name, value):
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    def page(name):
        return F.concat(F.lit("<urn:page:"), F.col(name).cast("string"), F.lit(">"))

    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(full, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.coalesce(page("page_id"), F.lit("<urn:page:>"))), line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")), line("WARC-Refers-To", page("refers_to")),
        line("WARC-Profile", F.when(~full, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("X-Payload-Length", F.col("size").cast("string")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    records.select(record).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


class ArchiveFile(InputPartition):
    """One archive, read by one task."""

    def __init__(self, path: str):
        self.path = path


class WarcReader(DataSourceReader):
    """Reads the records that pass the pushed filters; the others' blocks are skipped unread."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.allowed = path, payload, {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull)) else None
            if column not in HEADERS or column == "payload_bytes":
                yield f
            elif isinstance(f, IsNotNull):
                self.allowed.setdefault(column, None)
            else:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                before = self.allowed.get(column)
                self.allowed[column] = values if before is None else values & before

    def partitions(self) -> list[InputPartition]:
        import pyarrow.fs as pafs

        files, root = filesystem(self.path)
        info = files.get_file_info(root)
        found = [info] if info.is_file else files.get_file_info(pafs.FileSelector(root, recursive=True))
        names = [f.path for f in found if f.is_file and f.size and not os.path.basename(f.path).startswith(("_", "."))]
        return [ArchiveFile(n) for n in sorted(names)]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        files, _ = filesystem(self.path)
        rows, size = [], 0
        with files.open_input_stream(partition.path, compression=None) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else raw
            for row in read_records(stream, self.allowed, self.payload):
                rows.append(row)
                size += len(row["payload"] or b"")
                if len(rows) >= ROWS_PER_BATCH or size >= BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SCHEMA)


ARROW_SCHEMA = pa.schema([*((c, pa.int64() if c == "payload_bytes" else pa.string()) for c in HEADERS), ("payload", pa.binary())])


def _lines(stream) -> Iterator[bytes]:
    """Header lines up to the empty one."""
    while (line := stream.readline().rstrip(b"\r\n")):
        yield line


def read_records(stream, allowed: dict[str, set[str] | None], payload: bool) -> Iterator[dict]:
    """Parse each record's headers, then its payload only if the record is wanted.

    ``allowed`` gives a column's permitted values, or None for any but null.
    """
    while (version := stream.readline()):
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {version[:40]!r}")
        pairs = (line.decode("utf-8", "replace").partition(":") for line in _lines(stream))
        headers = {name.strip().lower(): value.strip() for name, _, value in pairs}
        row = {column: headers.get(name) for column, name in HEADERS.items()}
        left = int(headers["content-length"])
        wanted = all(row[c] is not None and (v is None or row[c] in v) for c, v in allowed.items())
        body = None
        if wanted and payload and row["record_type"] != "revisit":
            block = stream.read(left)
            left -= len(block)
            body = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
        while left:
            skipped = len(stream.read(min(left, 1 << 20)))
            if not skipped:
                raise EOFError("an archive ends inside a record")
            left -= skipped
        if wanted:
            size = row["payload_bytes"]
            yield row | {"payload": body, "payload_bytes": int(size) if size else None}


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)``; with option ``payload`` = ``false`` no payload is decoded."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} {'long' if c == 'payload_bytes' else 'string'}" for c in HEADERS) + ", payload binary"

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the archives below ``path``, one task per file.

    Filters on header columns (``record_type``, ``target_uri`` and so on) reach the
    reader, which then passes over the blocks of other records.  Revisits have a null payload.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
