"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barflow.llm.tables import join_spread, stored, with_rank

# Groups above this share of a shard choose before all smaller ones, which can always fill what is left.
LARGE = 1 / 16


def _quota(total: int, shards: int) -> list[int]:
    """Rows per shard, at most one apart."""
    return [total // shards + (k < total % shards) for k in range(shards)]


def _place(places: list[int]) -> Column:
    """The shard of the row numbered ``__rank``, if rows take so many ``places`` of each shard in turn."""
    ends = [F.lit(sum(places[:k + 1])).cast("long") for k in range(len(places))]
    return F.size(F.filter(F.array(*ends), lambda end: end <= F.col("__rank"))).cast("int")


def _favourite(room: list[int]) -> Column:
    """The shard with most of a group's members among those with room for all of them, or -1.

    Equal votes are told apart by a hash, so that groups don't all ask for the same shard.
    """
    options = [F.when(F.col("n") <= free, F.struct(
        F.coalesce(F.try_element_at("votes", F.lit(k)), F.lit(0)).alias("votes"),
        F.xxhash64("group", F.lit(k)).alias("tie"), F.lit(k).alias("shard"))) for k, free in enumerate(room)]
    return F.coalesce(F.array_max(F.array(*options))["shard"], F.lit(-1))


def grant_moves(asked: dict[tuple[int, int], int], room: list[int]) -> dict[tuple[int, int], int]:
    """How many of the groups that ask for a shard may move there, by (``shard``, size); ``room`` shrinks.

    The largest groups come first.  Where a large one has to ask again, the smaller
    ones wait for it.
    """
    granted, large = {}, LARGE * max(room)
    for size in sorted({n for _, n in asked}, reverse=True):
        refused = 0
        for shard in range(len(room)):
            wanted = asked.get((shard, size), 0)
            n = min(wanted, room[shard] // size)
            refused += wanted - n
            if n:
                granted[shard, size] = n
                room[shard] -= n * size
        if refused and size > large:
            break
    return granted


@dataclass
class Labels:
    """Shards of groups after label propagation."""

    homes: DataFrame  # group, n and shard; -1 if the group is parted
    parted: list[tuple[int, int, int, int]]  # group, first and last member and their shard
    room: list[int]  # places left in each shard
    rounds: int


def propagate_labels(groups: DataFrame, quotas: list[int]) -> Labels:
    """Move groups of linked documents together, each to the shard where most of its members are.

    ``groups`` has ``group``, its number of members ``n`` and ``votes``, a map from shard
    to members there.  In each round every group asks for its favourite among the
    shards that still have room for it, and moves are granted under the quotas, see
    :func:`grant_moves`; who is refused asks again.  Documents that have not moved yet,
    or have no links, make way.  A group that fits nowhere is larger than all that do:
    it fills the emptiest shards, so fewer groups are parted than there are shards.
    """
    spark, room, parted, rounds = groups.sparkSession, list(quotas), [], 0
    homes = groups.select("group", "n", F.lit(-1).alias("shard")).limit(0)
    while True:
        asking = groups.withColumn("to", _favourite(room))
        asked = {(r["to"], r["n"]): r["groups"]
                 for r in asking.groupBy("to", "n").agg(F.count(F.lit(1)).alias("groups")).collect()}
        if not asked:
            return Labels(homes, parted, room, rounds)
        rounds += 1
        nowhere = any(to < 0 for to, _ in asked)
        if nowhere:
            # Fewer rows than there are shards, as each is larger than any room left.
            for r in asking.where("to < 0").orderBy(F.desc("n"), "group").collect():
                first = 0
                for shard in sorted(range(len(room)), key=lambda k: (-room[k], -r["votes"].get(k, 0))):
                    n = min(r["n"] - first, room[shard])
                    if n:
                        parted.append((r["group"], first, first + n - 1, shard))
                        room[shard] -= n
                        first += n
        granted = grant_moves({pair: n for pair, n in asked.items() if pair[0] >= 0}, room)
        table = F.broadcast(spark.createDataFrame([(*pair, n) for pair, n in granted.items()], "to int, n long, granted long"))
        ranked = with_rank(asking, ["to", "n"], ["group"], "__rank", ["group"]).join(table, ["to", "n"], "left")
        moved = (F.col("to") < 0) | (F.col("__rank") < F.coalesce("granted", F.lit(0)))
        ranked = stored(ranked.select("group", "n", "votes", F.col("to").alias("shard"), moved.alias("moved")), "labels")
        homes = homes.unionByName(ranked.where("moved").select("group", "n", "shard"))
        groups = ranked.where("not moved").select("group", "n", "votes")


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Deal documents to ``shards`` shards whose row counts differ by at most one, equal texts together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 8 for the id),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard from 0.

    All documents are dealt to shards first.  Those of equal text are linked, and
    :func:`propagate_labels` moves them together.  The others stay where they are, or
    leave a shard that has become too full for one with places left.  Texts are read
    once and never shuffled.

    A null text is an empty one.  Repeated rows are placed one by one.
    """
    spark = docs.sparkSession
    text, row = F.coalesce("text", F.lit("")), F.monotonically_increasing_id()
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text, F.octet_length(text)).alias("group"), row.alias("row"))
        .withColumn("dealt", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")), "rows")
    groups = stored(rows.groupBy("group", "dealt").agg(F.count(F.lit(1)).alias("n")).groupBy("group").agg(
        F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("dealt", "n"))).alias("votes")).where("n > 1"), "groups")
    labels = propagate_labels(groups, _quota(rows.count(), shards))
    marked = stored(join_spread(rows, labels.homes, ["group"], "left"), "rows")
    dealt = marked.where("shard >= 0").drop("group", "dealt")
    if labels.parted:
        places = F.broadcast(spark.createDataFrame(labels.parted, "group long, first long, last long, shard int"))
        members = with_rank(marked.where("shard < 0").drop("shard", "dealt"), ["group"], ["row"], "__rank", ["row"])
        dealt = dealt.unionByName(members.join(places, "group").where("__rank between first and last")
                                  .drop("group", "first", "last", "__rank"))
    # Documents without links stay up to the number of places left, and the rest fill the other shards.
    single = marked.where("shard is null").drop("group", "shard").withColumnRenamed("dealt", "shard")
    found = {r["shard"]: r["n"] for r in single.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    ranked = stored(with_rank(single, ["shard"], ["row"], "__rank", ["row"]), "rows")
    stays = F.col("__rank") < F.element_at(F.array(*[F.lit(n).cast("long") for n in labels.room]), F.col("shard") + 1)
    left = [max(0, n - found.get(k, 0)) for k, n in enumerate(labels.room)]
    leaving = with_rank(ranked.where(~stays).drop("__rank", "shard"), [], ["row"], "__rank", ["row"])
    dealt = dealt.unionByName(ranked.where(stays).drop("__rank")).unionByName(
        leaving.withColumn("shard", _place(left)).drop("__rank"))
    return with_rank(dealt, ["shard"], ["row"], "slot", ["row"]).select("doc_id", "size", "text_crc32", "shard", "slot")
