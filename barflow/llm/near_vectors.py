"""Near duplicates among embeddings: overlapping clusters, one proximity graph, exact links.

Vectors of one label are split into clusters that overlap, until each fits a task.  Every
cluster gets a pruned proximity graph; a vector's neighbour lists from all its clusters are
united; and a search from the cluster's medoid follows them to everything in range.
Crowds of near copies too large for a task are recognised by their common centre: vectors
close enough to it are all linked to each other, so they are counted, not compared.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barflow.llm.components import connected_components
from barflow.llm.tables import join_spread, stored
from barflow.llm.vector_graph import build, linked, unit
from barflow.session import ship_package

SAMPLE = 1024  # vectors of a cluster that its centres are fitted to
MAX_CENTRES = 32
CROWD_SHARE = 0.05  # of the sample, to look like a crowd
BLOCK = 8192  # vectors in one task while they are dealt out
MEMBER, CORE, RIM = 0, 1, 2
_FOUND = "row long, n long, lead long"


def _fit_centres(least: float, limit: int):
    core = sqrt((1 + least) / 2) + 1e-9  # two vectors this close to a third have a cosine over least

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        x, shard, size = unit(group["embedding"]), group["shard"].iloc[0], int(group["size"].iloc[0])
        crowds, left = [], np.ones(len(x), dtype=bool)
        close = x @ x.T >= core
        while (close[:, left].sum(axis=1) * left).max() >= max(2, CROWD_SHARE * len(x)):
            heart = int((close[:, left].sum(axis=1) * left).argmax())
            centre = x[close[heart] & left].mean(axis=0)
            crowds.append(centre / np.linalg.norm(centre))
            left &= ~close[heart]
        rest = x[left] if left.any() else x[:1]
        k = min(MAX_CENTRES, len(rest), ceil(2 * size / limit))
        centres = rest[np.linspace(0, len(rest) - 1, k).astype(int)]
        for _ in range(8):
            nearest = (rest @ centres.T).argmax(axis=1)
            sums = np.array([rest[nearest == c].sum(axis=0) if (nearest == c).any() else centres[c] for c in range(k)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        return pd.DataFrame({"shard": shard, "crowd": [True] * len(crowds) + [False] * k,
                             "centre": [*map(list, crowds), *map(list, centres)]})

    return fit


def _deal(least: float, margin: float):
    core = sqrt((1 + least) / 2) + 1e-9
    rim = np.cos(np.arccos(least) + np.arccos(core)) - 1e-9  # anything farther from a crowd's centre links to none of it

    def deal(key: tuple, rows: pd.DataFrame, centres: pd.DataFrame) -> pd.DataFrame:
        if rows.empty:
            return pd.DataFrame({"row": [], "embedding": [], "shard": [], "role": []})
        x, crowd = unit(rows["embedding"]), centres["crowd"].to_numpy(dtype=bool)
        sim = x @ unit(centres["centre"]).T
        to_crowd, to_rest = sim[:, crowd], sim[:, ~crowd]
        home = np.where((to_crowd >= core).any(axis=1), (to_crowd >= core).argmax(axis=1) if crowd.any() else 0, -1)
        at, place = np.nonzero((to_rest >= to_rest.max(axis=1, keepdims=True) - margin) & (home < 0)[:, None])
        # Two crowds' members meet once: those of the earlier crowd look at the later one.
        edge, near = np.nonzero((to_crowd >= rim) & (np.arange(crowd.sum()) > home[:, None]))
        inside = np.flatnonzero(home >= 0)
        take = np.concatenate([at, inside, edge])
        names = [f"{key[0]}/{k}" for k in place] + [f"{key[0]}/crowd{k}" for k in [*home[inside], *near]]
        return pd.DataFrame({"row": rows["row"].to_numpy()[take], "embedding": rows["embedding"].to_numpy()[take],
                             "shard": names, "role": [MEMBER] * len(at) + [CORE] * len(inside) + [RIM] * len(edge)})

    return deal


def split_clusters(members: DataFrame, least: float, limit: int, margin: float) -> tuple[DataFrame, DataFrame]:
    """Split shards of ``row``, ``shard`` and ``embedding`` until each has at most ``limit`` vectors.

    A vector goes to its nearest centre and to any that is nearly as near (a cosine less by
    ``margin`` at most).  The second table has crowds: their core, whose vectors are all
    linked, and the rim around it, which may be.
    """
    kind = members.schema["embedding"].dataType.simpleString()
    schema = f"row long, embedding {kind}, shard string, role int"
    settled, crowds = [], []
    for _ in range(12):  # each round leaves a fraction; what cannot be told apart by then stays together
        sizes = stored(members.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).withColumn("size", F.col("n")), "sizes")
        large = sizes.where(F.col("n") > limit)
        if large.isEmpty():
            break
        settled.append(members.join(large, "shard", "left_anti"))
        large_members = join_spread(members, large, ["shard"])
        first = Window.partitionBy("shard").orderBy(F.xxhash64("row"), "row")
        sample = large_members.withColumn("k", F.row_number().over(first)).where(F.col("k") <= SAMPLE)
        centres = sample.groupBy("shard").applyInPandas(
            _fit_centres(least, limit), "shard string, crowd boolean, centre array<double>")
        blocks = F.ceil(F.col("size") / BLOCK).cast("int")
        centres = stored(centres, "centres").join(large, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
        rows = large_members.withColumn("block", F.pmod(F.xxhash64("row"), blocks).cast("int"))
        dealt = stored(rows.groupBy("shard", "block").cogroup(centres.groupBy("shard", "block"))
                       .applyInPandas(_deal(least, margin), schema), "clusters")
        crowds.append(dealt.where(F.col("role") != MEMBER))
        members = dealt.where(F.col("role") == MEMBER).drop("role")
    return (reduce(DataFrame.unionByName, [*settled, members]),
            reduce(DataFrame.unionByName, crowds) if crowds else members.withColumn("role", F.lit(CORE)).limit(0))


def cluster_links(members: DataFrame, least: float) -> DataFrame:
    """Links within clusters: ``row``, its number of links ``n`` and the smallest row ``lead`` that they lead to."""
    def graph(group: pd.DataFrame) -> pd.DataFrame:
        row, near = group["row"].to_numpy(), build(unit(group["embedding"]))
        return pd.DataFrame({"row": row, "shard": group["shard"], "near": [row[k[k >= 0]] for k in near]})

    def walk(group: pd.DataFrame) -> pd.DataFrame:
        row, shard = group["row"].to_numpy(), group["shard"].iloc[0]
        place = pd.Index(row)
        lists = [place.get_indexer(np.unique(k)) for k in group["near"]]
        near = np.full((len(row), max(map(len, lists))), -1)
        for k, known in enumerate(lists):
            near[k, :len(known)] = known
        # A link of vectors that share several clusters counts in the first of them.
        codes, before = {}, [[s for s in shards if s < shard] for shards in group["shards"]]
        elsewhere = np.full((len(row), max(map(len, before))), -1)
        for k, names in enumerate(before):
            elsewhere[k, :len(names)] = [codes.setdefault(s, len(codes)) for s in names]
        order = np.argsort(row)  # groups are then led by their smallest row
        where = np.argsort(order)
        near = np.where(near >= 0, where[near], -1)[order]
        n, lead = linked(unit(group["embedding"])[order], near, least, elsewhere[order])
        return pd.DataFrame({"row": row[order], "n": n, "lead": row[order][lead]})

    lists = members.groupBy("shard").applyInPandas(graph, "row long, shard string, near array<long>")
    united = lists.groupBy("row").agg(F.flatten(F.collect_list("near")).alias("near"), F.collect_list("shard").alias("shards"))
    return members.join(united, "row").groupBy("shard").applyInPandas(walk, _FOUND)


def crowd_links(crowds: DataFrame, least: float) -> DataFrame:
    """Links of crowds, as :func:`cluster_links` returns them.

    The vectors of a core are all linked to each other and only counted.  Those of the rim
    are compared with the core, both in blocks.
    """
    core = crowds.where(F.col("role") == CORE).drop("role")
    rim = crowds.where(F.col("role") == RIM).drop("role")
    sizes = stored(core.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("lead"))
                   .join(rim.groupBy("shard").agg(F.count(F.lit(1)).alias("rim")), "shard", "left")
                   .withColumn("size", F.col("n")), "crowds")
    core = stored(join_spread(core, sizes, ["shard"]), "core")
    counted = core.select("row", (F.col("size") - 1).alias("n"), "lead")

    def dealt(rows: DataFrame, own: str, other: str, size: str, other_size: str) -> DataFrame:
        return rows.withColumn(own, F.pmod(F.xxhash64("row"), F.ceil(F.col(size) / BLOCK)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.ceil(F.col(other_size) / BLOCK).cast("int") - 1)))

    def compare(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        if inner.empty or outer.empty:
            return pd.DataFrame({"row": [], "n": [], "lead": []})
        x, y = unit(inner["embedding"]), unit(outer["embedding"])
        n, m = np.zeros(len(x), dtype=np.int64), np.zeros(len(y), dtype=np.int64)
        for low in range(0, len(x), 512):
            hit = x[low:low + 512] @ y.T >= least
            n[low:low + 512] = hit.sum(axis=1)
            m += hit.sum(axis=0)
        lead = int(inner["lead"].iloc[0])
        return pd.DataFrame({"row": [*inner["row"], *outer["row"]], "n": [*n, *m],
                             "lead": [*inner["row"], *np.where(m > 0, lead, outer["row"])]})

    rim = rim.join(sizes.where(F.col("rim") > 0), "shard")
    keys = ("shard", "inner", "outer")
    compared = dealt(core.where(F.col("rim") > 0), "inner", "outer", "size", "rim").groupBy(*keys).cogroup(
        dealt(rim, "outer", "inner", "rim", "size").groupBy(*keys)).applyInPandas(compare, _FOUND)
    return counted.unionByName(compared)


def audit_recall(rows: DataFrame, found: DataFrame, least: float, queries: int = 1000) -> float:
    """The share of true links that ``found`` counts, for ``queries`` vectors compared with all others."""
    asked = rows.orderBy(F.xxhash64("row"), "row").limit(queries).toPandas()
    parts = {shard: (group["row"].to_numpy(), unit(group["embedding"])) for shard, group in asked.groupby("shard")}

    def compare(batches):
        for batch in batches:
            for shard, group in batch.groupby("shard"):
                if shard in parts:
                    row, x = parts[shard]
                    hits = (x @ unit(group["embedding"]).T >= least) & (row[:, None] != group["row"].to_numpy())
                    yield pd.DataFrame({"row": row, "links": hits.sum(axis=1)})

    true = rows.mapInPandas(compare, "row long, links long").groupBy("row").agg(F.sum("links").alias("links"))
    links, counted = true.join(found, "row", "left").agg(
        F.sum("links"), F.sum(F.least("links", F.coalesce("n", F.lit(0))))).first()
    return counted / links if links else 1.0


def group_near_vectors(vectors: DataFrame, least: float = 0.93, limit: int = 1024, margin: float = 0.05,
                       min_recall: float = 0.95) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group what is linked.

    ``vectors`` has ``vec_id``, ``embedding`` (array of numbers) and ``label``.  Result, one row
    per vector: ``vec_id``, ``n_links`` (other vectors linked to it), ``component_id`` (smallest
    ``vec_id`` that links lead to, its own included) and ``kept`` (it is that vector).  Rows
    without a label, and vectors that are null, empty, zero or hold null or non-finite numbers,
    link to nothing; nor do vectors of different lengths.  Repeated rows are vectors of their own.

    Every link found is checked in double precision.  The clusters are made to overlap more
    until an audit of 1,000 vectors against all others finds ``min_recall`` of their links.
    """
    ship_package(vectors.sparkSession)
    # Row numbers rise with vec_id, so the smallest row of a group has the smallest vec_id.
    rows = stored(vectors.select("vec_id", "embedding", "label").orderBy(F.asc_nulls_last("vec_id"))
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).select(
        "row", "embedding", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding")).alias("shard"))
    for _ in range(3):
        clusters, crowds = split_clusters(usable, least, limit, margin)
        found = stored(cluster_links(clusters, least).unionByName(crowd_links(crowds, least)), "links")
        counts = stored(found.groupBy("row").agg(F.sum("n").alias("n")), "counts")
        if audit_recall(usable, counts, least) >= min_recall:
            break
        margin *= 2
    groups = stored(connected_components(found.where("row != lead").select("row", "lead")), "groups")
    heads = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).join(
        rows.select(F.col("row").alias("component"), F.col("vec_id").alias("component_id")), "component")
    groups = join_spread(groups, heads, ["component"]).select(F.col("node").alias("row"), "component_id", F.lit(True).alias("grouped"))
    component = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id"))
    return (rows.select("row", "vec_id").join(counts, "row", "left").join(groups, "row", "left")
            .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.col("vec_id").eqNullSafe(component).alias("kept")))
