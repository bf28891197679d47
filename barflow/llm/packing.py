"""Best-fit packing of tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import arrow_pass, stored, with_rank
from barflow.llm.tokens import encoder

PIECES = "doc_id {id_type}, piece int, start long, length int, ids_crc32 long{ids}"
PLAN = "length int, from_rank long, to_rank long, per_sequence long, first_sequence long, at long"


def _cut(batch: pa.RecordBatch, tokenizer: str, end_id: int, max_tokens: int, with_ids: bool) -> dict[str, pa.Array]:
    ids, bounds = encoder(tokenizer).encode(batch.column("text"), end_id)
    size = np.diff(bounds)
    n_pieces = -(-size // max_tokens)
    doc = np.repeat(np.arange(len(size)), n_pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
    start = piece * max_tokens
    length = np.minimum(size[doc] - start, max_tokens)
    first = bounds[doc] + start
    raw = ids.astype("<u4", copy=False)
    out = {
        "doc_id": batch.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
        "start": pa.array(start), "length": pa.array(length, pa.int32()),
        "ids_crc32": pa.array([zlib.crc32(raw[a:a + n]) for a, n in zip(first, length)], pa.int64()),
    }
    if with_ids:
        out["ids"] = pa.ListArray.from_arrays(pa.array(np.append(first, bounds[-1]), pa.int32()),
                                              pa.array(ids.astype(np.int32)))
    return out


def plan_sequences(counts: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int, int, int]]:
    """Fill sequences of ``max_tokens`` with ``counts[length]`` pieces of each length.

    Pieces of one length are interchangeable, and so are gaps of one size, so both
    sides are sorted runs with a count: at most ``max_tokens`` of each, however
    large the corpus.  A round goes as follows:

    1. every run of pieces finds its successor, the smallest gap that holds it;
    2. where several runs want the same gaps, the longer pieces rank first;
    3. the winners take as many of the gaps as they need, each filled with as many
       copies as fit, and what is left of a gap becomes a smaller gap.

    Rounds repeat while any run has a successor.  Then the longest pieces left
    open new sequences, and the rounds go on.

    Returns rows of :data:`PLAN`: the pieces of ``length`` ranked ``from_rank`` up
    to ``to_rank`` fill sequences from ``first_sequence`` on, ``per_sequence`` in
    each, beginning at token ``at``.
    """
    left = {n: c for n, c in counts.items() if c}
    placed = dict.fromkeys(left, 0)
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs of sequences (first, how many)
    plan, opened = [], 0

    def fill(length: int, size: int, first: int, available: int) -> int:
        """Put pieces into up to ``available`` sequences with a gap of ``size``; returns how many were used."""
        fits = size // length
        whole = min(available, left[length] // fits)
        rest = left[length] - whole * fits if whole < available else 0
        rest = rest if rest < fits else 0
        for used, copies, start in ((whole, fits, first), (int(rest > 0), rest, first + whole)):
            if used:
                done = placed[length]
                plan.append((length, done, done + used * copies, copies, start, max_tokens - size))
                placed[length] += used * copies
                left[length] -= used * copies
                if size > copies * length:
                    gaps.setdefault(size - copies * length, []).append((start, used))
        return whole + int(rest > 0)

    while left:
        sizes = np.array(sorted(gaps), dtype=np.int64)
        lengths = np.array(sorted(left, reverse=True), dtype=np.int64)
        successor = np.searchsorted(sizes, lengths)
        fitting = successor < len(sizes)
        # The longest pieces come first; one that fits nowhere opens sequences before any shorter one moves.
        if not fitting[0]:
            length = int(lengths[0])
            opened += fill(length, max_tokens, opened, -(-left[length] // (max_tokens // length)))
        else:
            stop = int(np.argmin(fitting)) if not fitting.all() else len(lengths)
            for length, size in zip(lengths[:stop].tolist(), sizes[successor[:stop]].tolist()):
                runs = gaps.pop(size, [])
                while runs and left[length]:
                    first, available = runs.pop()
                    used = fill(length, size, first, available)
                    if used < available:
                        runs.append((first + used, available - used))
                if runs:
                    gaps[size] = runs + gaps.get(size, [])
        left = {n: c for n, c in left.items() if c}
    return plan


def pack_documents(docs: DataFrame, tokenizer: str, max_tokens: int = 2048, end_id: int = 0,
                   with_ids: bool = False) -> DataFrame:
    """Pack every document's token ids into as few sequences of ``max_tokens`` as best fit finds.

    A document is its text's ids and ``end_id``; only one longer than a sequence is
    cut.  Returns one row per piece: ``doc_id``, ``piece``, ``start`` (in its
    document), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (in its
    sequence), and the ids themselves with ``with_ids``.

    Texts are tokenised where they are read and only the pieces' lengths move:
    their counts by length give the plan, and a piece's rank among those of its
    length gives its place in it.

    A null text is an empty document (one token).  Repeated rows are packed as often
    as they occur, also with equal or null ids.  Other columns are left out.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pieces = stored(arrow_pass(
        docs.select("doc_id", "text"), lambda batch: _cut(batch, tokenizer, end_id, max_tokens, with_ids),
        PIECES.format(id_type=id_type, ids=", ids array<int>" if with_ids else "")), "pieces")
    # At most max_tokens rows reach the driver.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(plan_sequences(counts, max_tokens), PLAN)
    ranked = with_rank(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "__rank", ["doc_id", "piece", "ids_crc32"])
    step = F.col("__rank") - F.col("from_rank")
    return (ranked.join(F.broadcast(plan), "length")
            .where((F.col("__rank") >= F.col("from_rank")) & (F.col("__rank") < F.col("to_rank")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("first_sequence") + F.floor(step / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("at") + step % F.col("per_sequence") * F.col("length")).alias("offset"),
                    *(["ids"] if with_ids else [])))
