"""SimHash near-duplicates found by multi-index hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.tables import arrow_pass, join_spread, keeping_columns, stored

SEGMENT_BITS = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: a bit is 1 if set in over half of their XXH64 hashes.

    Words are runs without white space, A-Z lower-cased.  A text of fewer words is
    one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle_words, len(words))
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), (starts[width:] - 1).tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[k:k + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprints(batch: pa.RecordBatch, shingle_words: int) -> dict[str, pa.Array]:
    values = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
    return {"doc_id": batch.column("doc_id"), "fingerprint": pa.array(np.array(values, dtype=np.uint64).view(np.int64))}


def _bucket_links(batch: pa.RecordBatch, max_distance: int) -> dict[str, pa.Array]:
    """Links that join up each bucket's members: a member is compared with all, but linked once per group it meets."""
    out_a, out_b = [], []
    for members in batch.column("members"):
        points = np.unique(np.array(members.as_py(), dtype=np.int64)).view(np.uint64)
        group = np.arange(len(points))
        for i in range(1, len(points)):
            near = np.flatnonzero(np.bitwise_count(points[:i] ^ points[i]) <= max_distance)
            met, first = np.unique(group[near], return_index=True)
            out_a += [points[i]] * len(met)
            out_b += points[near[first]].tolist()
            group[np.isin(group, met)] = i
            group[i] = i
    return {"a": pa.array(np.array(out_a, dtype=np.uint64).view(np.int64)),
            "b": pa.array(np.array(out_b, dtype=np.uint64).view(np.int64))}


def _ball(value, bits: range) -> list:
    """``value`` and every value that differs from it in one of ``bits``."""
    return [value, *(value.bitwiseXOR(F.lit(1 << b if b < 63 else -(1 << 63))) for b in bits)]


def fingerprint_links(points: DataFrame, max_distance: int = 4, bucket_limit: int = 1024) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_distance`` (up to 4) bits apart.

    Two such fingerprints differ in at most 2 bits of the upper 32-bit segment or in
    at most 1 bit of the lower.  Each is entered in a table for either segment:

    * upper: under the 33 values within 1 bit, as balls of radius 1 meet if their
      centres are 2 bits apart
    * lower: under its own value, and if that has an even number of ones, under those
      within 1 bit, too, as of two neighbours exactly one is even

    Those that meet under a value are compared in full.  A bucket yields links that
    connect it, not all its pairs.

    Members of a bucket over ``bucket_limit`` are linked by whole-fingerprint balls
    instead: two are within ``max_distance`` bits exactly if balls of half that
    radius share a value, and all that share one are linked to the smallest.
    """
    if not 0 <= max_distance <= 4:
        raise ValueError("max_distance must lie between 0 and 4")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", SEGMENT_BITS)
    # Values of the upper segment are stored as their complements, which are negative, to keep the tables apart.
    upper = F.array(*[F.bitwise_not(k) for k in _ball(high, range(SEGMENT_BITS))])
    lower = F.when(F.bit_count(low) % 2 == 0, F.array(*_ball(low, range(SEGMENT_BITS)))).otherwise(F.array(low))
    entries = points.select("fingerprint", F.explode(F.concat(upper, lower)).alias("key"))
    buckets = stored(entries.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "buckets")
    meeting = (entries.join(buckets.where(f"n <= {bucket_limit}").select("key"), "key")
               .groupBy("key").agg(F.collect_list("fingerprint").alias("members")).select("members").distinct())
    links = _grouped_links(meeting, max_distance)
    crowded = buckets.where(f"n > {bucket_limit}")
    if not crowded.isEmpty():
        members = join_spread(entries, crowded, ["key"]).select("fingerprint").distinct()
        links = links.unionByName(_ball_links(members, max_distance))
    return links.distinct()


def _grouped_links(buckets: DataFrame, max_distance: int) -> DataFrame:
    return arrow_pass(buckets, lambda batch: _bucket_links(batch, max_distance), "a long, b long", texts=False)


def _ball_links(members: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints whose balls share a value: radii that add up to ``max_distance``."""
    one = [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    flips = [[0]]
    for _ in range((max_distance + 1) // 2):
        flips.append(sorted({f ^ b for f in flips[-1] for b in one} - {x for level in flips for x in level}))
    wide = [x for level in flips for x in level]
    near = [x for level in flips[:max_distance // 2 + 1] for x in level]
    spark = members.sparkSession

    def ball(values: list[int]) -> DataFrame:
        # The list of bit patterns depends on max_distance alone.
        return members.join(F.broadcast(spark.createDataFrame([(values,)], "flips array<long>"))).select(
            "fingerprint", F.explode("flips").alias("flip")).select(
            "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))

    centres = ball(near).groupBy("point").agg(F.min("fingerprint").alias("b"))
    return (ball(wide).join(centres, "point").select(F.col("fingerprint").alias("a"), "b")
            .where("a != b").distinct())


def group_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                          bucket_limit: int = 1024) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links reach.  A null or
    empty text has fingerprint 0 and is linked like any other.  Rows with a null
    ``doc_id`` belong to groups but name none; a group of such rows has a null id.
    Repeated rows are returned as often as they occur.
    """
    prints = stored(arrow_pass(docs.select("doc_id", "text"), lambda batch: _fingerprints(batch, shingle_words),
                               f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")), "points")
    reach = connected_components(fingerprint_links(points, max_distance, bucket_limit))
    labelled = points.join(reach.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id", "n")
    return join_spread(prints, groups, ["fingerprint"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest ``doc_id``.

    Of rows with that same id one stays.  Rows without an id all stay.
    """
    groups = group_near_duplicates(docs.where("doc_id is not null"), shingle_words, max_distance)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return keeping_columns(docs, lambda own: own.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                           .unionByName(own.where("doc_id is null")))
