"""Token ids in Arrow files of equal-length sequences that can be mapped into memory."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.storage import filesystem
from barflow.llm.tables import stored
from barflow.llm.tokens import encoder
from barflow.llm.words import chunks
from barflow.session import ship_package

SEQUENCES_PER_BATCH = 256
FILES = "part int, tokens string, index string, n_docs long, n_tokens long"


class SequenceWriter:
    """Writes a stream of ids as record batches of fixed-size lists ``input_ids`` and ``mask``.

    Every batch but the last holds ``SEQUENCES_PER_BATCH`` sequences, so sequence i is
    found without an index.  The last sequence is filled up with 0, where ``mask`` is
    false.
    """

    def __init__(self, sink, length: int, kind: np.dtype):
        self.length, self.kind = length, kind
        ids = pa.list_(pa.from_numpy_dtype(kind), length)
        self.schema = pa.schema([("input_ids", ids), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.n_waiting, self.n_tokens = [], 0, 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids.astype(self.kind))
        self.n_waiting += len(ids)
        self.n_tokens += len(ids)
        size = SEQUENCES_PER_BATCH * self.length
        if self.n_waiting >= size:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // size * size
            for k in range(0, whole, size):
                self._write(ids[k:k + size])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        n = -(-len(ids) // self.length) * self.length
        mask = np.arange(n) < len(ids)
        ids = np.concatenate([ids, np.zeros(n - len(ids), dtype=self.kind)])
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self.length),
            pa.FixedSizeListArray.from_arrays(pa.array(mask), self.length)], schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting))
        self.file.close()


class SequenceFile:
    """Random access to one file's sequences and tokens; on a local disk nothing is copied or read ahead."""

    def __init__(self, path: str):
        files, name = filesystem(path)
        local = files.type_name == "local"
        self.file = pa.ipc.open_file(pa.memory_map(name) if local else files.open_input_file(name))
        self.length = self.file.schema.field("input_ids").type.list_size

    def _values(self, batch: int, column: str) -> np.ndarray:
        return self.file.get_batch(batch).column(column).flatten().to_numpy(zero_copy_only=column == "input_ids")

    def sequence(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of sequence ``i``."""
        batch, at = divmod(i, SEQUENCES_PER_BATCH)
        part = slice(at * self.length, (at + 1) * self.length)
        return self._values(batch, "input_ids")[part], self._values(batch, "mask")[part]

    def tokens(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``stop``, counted over the file, in one array per record batch."""
        size = SEQUENCES_PER_BATCH * self.length
        while start < stop:
            batch, at = divmod(start, size)
            part = self._values(batch, "input_ids")[at:at + stop - start]
            yield part
            start += len(part)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Encode every document, add ``end_id``, and write all ids in ascending ``doc_id`` order below ``path``.

    Each task writes one range of ids: a file of sequences of ``length`` tokens
    and an index of the documents in it.  Returns one row per pair of files, in
    order by ``part``; a file that a lost or repeated task has left is not listed.
    Ids take two bytes each if the vocabulary allows.

    A null text is an empty document.  Rows with a null ``doc_id`` come first, and
    rows of equal ``doc_id`` follow each other.
    """
    from tokenizers import Tokenizer

    ship_package(docs.sparkSession)
    size = max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1)
    kind = np.dtype(np.uint16 if size <= 1 << 16 else np.uint32)
    files, root = filesystem(path)
    files.create_dir(root, recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = filesystem(path)
        writer, n_docs = None, 0
        for batch in chunks(batches):
            if writer is None:
                part, run = TaskContext.get().partitionId(), uuid.uuid4().hex
                names = [f"{path}/{part:06d}-{run}.{k}.arrow" for k in ("tokens", "index")]
                sinks = [files.open_output_stream(filesystem(n)[1]) for n in names]
                writer = SequenceWriter(sinks[0], length, kind)
                schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("n_tokens", pa.int64())])
                index = pa.ipc.new_file(sinks[1], schema)
            ids, bounds = encoder(tokenizer).encode(batch.column("text"), end_id)
            index.write_batch(pa.record_batch(
                [batch.column("doc_id"), pa.array(bounds[:-1] + writer.n_tokens), pa.array(np.diff(bounds))], schema=schema))
            writer.add(ids)
            n_docs += batch.num_rows
        if writer is not None:
            for x in (writer, index, *sinks):
                x.close()
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "tokens": names[:1], "index": names[1:],
                "n_docs": [n_docs], "n_tokens": [writer.n_tokens]})

    # The hash cuts a long run of equal ids.
    ordered = docs.select("doc_id", "text", F.xxhash64("text").alias("tie")).repartitionByRange("doc_id", "tie")
    return stored(ordered.sortWithinPartitions("doc_id", "tie").select("doc_id", "text").mapInArrow(write, FILES), "files")


def read_token_files(spark: SparkSession, files: DataFrame, id_type: str = "long") -> DataFrame:
    """Each document of the listed files: ``doc_id``, ``start`` (tokens before it in all files), ``n_tokens`` and ``ids_crc32``.

    One task reads one pair of files.  The checksum covers the ids as little-endian
    unsigned 32-bit integers.
    """
    listed, total = [], 0
    for r in files.orderBy("part").collect():  # as many rows as files
        listed.append((r["tokens"], r["index"], total))
        total += r["n_tokens"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            tokens = SequenceFile(row["tokens"])
            source, name = filesystem(row["index"])
            index = pa.ipc.open_file(source.open_input_file(name))
            for k in range(index.num_record_batches):
                docs = index.get_batch(k)
                checks = []
                for start, n in zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist()):
                    check = 0
                    for ids in tokens.tokens(start, start + n):
                        check = zlib.crc32(ids.astype("<u4"), check)
                    checks.append(check)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": docs.column("doc_id"), "start": pa.array(docs.column("start").to_numpy() + row["start"]),
                    "n_tokens": docs.column("n_tokens"), "ids_crc32": pa.array(checks, pa.int64())})

    one_each = spark.sparkContext.parallelize(listed, max(len(listed), 1))
    return spark.createDataFrame(one_each, "tokens string, index string, start long").mapInArrow(
        read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")
