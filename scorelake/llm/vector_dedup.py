"""Near-duplicate vectors by a flat search graph.

Vectors are dealt to the clusters of their nearest pivots, several each, so clusters overlap. Within a cluster each
vector gets edges to close vectors, robustly pruned: a neighbour is dropped if one already chosen is much closer to it.
The edge lists that a vector has from its clusters are united. Each vector is then searched for in its clusters: greedily
from medoids towards it, then outwards along edges for as long as vectors within the range turn up. Links are
confirmed by their cosine in double precision. Equal vectors count as one in the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.components import connected_components
from scorelake.llm.stages import append_from_text
from scorelake.session import written

#: Vectors a cluster has on average before overlap, and the most clusters (their pivots are held by every task).
CLUSTER, MOST_CLUSTERS = 500, 8192
#: Vectors that one graph holds on average at most; a larger cluster gets several graphs.
PART = 2000


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def pruned_neighbours(v: np.ndarray, degree: int = 16, pool: int = 48, slack: float = 1.2) -> np.ndarray:
    """Robustly pruned neighbours of unit vectors, as row numbers, padded with -1."""
    out = np.full((len(v), degree), -1)
    for at in range(0, len(v), 256):
        near = v[at:at + 256] @ v.T
        near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        top = np.argsort(-near, axis=1)[:, :min(pool, len(v) - 1)]
        far = 1 - np.take_along_axis(near, top, 1)
        between = 1 - np.einsum("qid,qjd->qij", v[top], v[top])
        open_ = np.ones(top.shape, bool)
        rows = np.arange(len(top))
        for k in range(degree):
            some = open_.any(1)
            if not some.any():
                break
            pick = open_.argmax(1)  # the closest that is left
            out[at + rows[some], k] = top[rows, pick][some]
            open_ &= slack * between[rows, pick] > far
            open_[rows, pick] = False
    return out


def _blocks(n: int, size: int) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, n, size))


def range_search(q: np.ndarray, v: np.ndarray, starts: np.ndarray, to: np.ndarray, least: float, steps: int = 24) -> np.ndarray:
    """Which rows of ``v`` the search finds within range of each query, as a table of truth values.

    Row r of ``v`` has edges to the rows ``to[starts[r]:starts[r + 1]]``, so a row with very many edges costs no other row
    any memory. A dot product of at least ``least`` is within range.
    """
    near = np.full((len(q), len(v)), -2.0)  # -2: not looked at

    def look(i: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look at the neighbours of row at[k] for query i[k]; returns those that are new."""
        new = np.zeros(near.shape, bool)
        for b in _blocks(len(i), 16384):
            n = starts[at[b] + 1] - starts[at[b]]
            edge = np.arange(n.sum()) + np.repeat(starts[at[b]] - (np.cumsum(n) - n), n)
            new[np.repeat(i[b], n), to[edge]] = True
        i, j = np.nonzero(new & (near == -2))
        for b in _blocks(len(i), 16384):
            near[i[b], j[b]] = np.einsum("nd,nd->n", q[i[b]], v[j[b]])
        return i, j

    rows = np.arange(len(q))
    medoids = [b.start + int((v[b] @ v[b].mean(0)).argmax()) for b in _blocks(len(v), 64)]
    near[:, medoids] = q @ v[medoids].T
    waiting = np.full(near.shape, -3.0)
    waiting[:, medoids] = near[:, medoids]
    for _ in range(steps):  # greedily towards the query
        pick = waiting.argmax(1)
        left = waiting[rows, pick] > -3
        if not left.any():
            break
        waiting[rows, pick] = -3
        i, j = look(rows[left], pick[left])
        waiting[i, j] = near[i, j]
    i, j = np.nonzero(near >= least)
    while len(i):  # outwards from what lies within the range
        i, j = look(i, j)
        inside = near[i, j] >= least
        i, j = i[inside], j[inside]
    return near >= least


def _lowest(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``n`` rows can reach over the links (i, j)."""
    low = np.arange(n)
    while True:
        now = low.copy()
        np.minimum.at(now, i, low[j])
        np.minimum.at(now, j, low[i])
        now = now[now]
        if (now == low).all():
            return low
        low = now


def _marks(near: np.ndarray, names: np.ndarray) -> np.ndarray:
    """A row for each row of ``near``, with 1 in the column of every cluster of ``names`` (sorted) that it lists."""
    out = np.zeros((len(near), len(names)), np.float32)
    i, k = np.nonzero(np.isin(near, names))
    out[i, np.searchsorted(names, near[i, k])] = 1
    return out


def vector_links(vectors: DataFrame, least: float = 0.95, overlap: int = 4) -> DataFrame:
    """What the graph search finds among distinct unit vectors (id, v, copies), summed up in each task.

    Rows (id, others, low): vectors within range of ``id``, copies counted, and the smallest id that links lead to. A vector
    has a row for each task that found links of it; a link is counted in one task only. The rows of a task grow with its
    vectors, not with its links. A cluster of more than ``PART`` vectors is dealt into parts, each with a graph of its own,
    and each pair of parts is a task.
    """
    n = vectors.count()
    shards = max(1, min(MOST_CLUSTERS, math.ceil(n / CLUSTER)))
    pivots = np.array([r.v for r in vectors.orderBy(F.xxhash64("id")).limit(shards).collect()])
    nearest = lambda rows: [np.argsort(-(np.array(rows) @ pivots.T), axis=1)[:, :overlap].astype(np.int32).tolist()]
    if n:
        dealt = append_from_text(vectors, F.col("v"), ["id", "v", "copies"], "near array<int>", nearest, rows=1024)
    else:
        dealt = vectors.withColumn("near", F.array().cast("array<int>"))
    dealt = written(dealt.select("id", "v", "copies", "near", F.explode("near").alias("cluster")), "vector-clusters")
    parts = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))  # a row a cluster
    dealt = dealt.join(F.broadcast(parts), "cluster").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))

    def build(group: pa.Table) -> pa.Table:
        ids, v = group["id"].to_numpy(), _matrix(group["v"])
        edges = pruned_neighbours(v) if len(v) > 1 else np.full((1, 1), -1)
        i, k = np.nonzero(edges >= 0)
        return pa.table({"id": np.concatenate([ids[i], ids[edges[i, k]]]), "to": np.concatenate([ids[edges[i, k]], ids[i]])})

    edges = dealt.select("cluster", "part", "id", "v").groupBy("cluster", "part").applyInArrow(build, "id long, to long")
    lists = written(edges.groupBy("id").agg(F.collect_set("to").alias("to")), "vector-edges")

    def search(group: pa.Table) -> pa.Table:
        group = group.sort_by("id")
        graph = group.filter(group["stored"])
        asking = group.filter(pc.invert(group["stored"]))
        alone = not len(asking)  # a part is searched for its own vectors
        asking = graph if alone else asking
        (ids, v, copies), (own, q, weight) = ((t["id"].to_numpy(), _matrix(t["v"]), t["copies"].to_numpy()) for t in (graph, asking))
        lists = graph["to"].combine_chunks()
        owner, to = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
        inside = ids[at] == to
        starts, at = np.concatenate([[0], np.cumsum(np.bincount(owner[inside], minlength=len(ids)))]), at[inside]
        hits = np.concatenate([range_search(q[b], v, starts, at, least) for b in _blocks(len(q), 64)])
        # Two vectors that share several clusters are linked in the first of these.
        cluster, near = group["cluster"][0].as_py(), [_matrix(t["near"]) for t in (asking, graph)]
        names = np.unique(np.concatenate([x[x < cluster] for x in near]))
        marks = [_marks(x, names) for x in near]
        hits &= marks[0] @ marks[1].T == 0
        if alone:
            hits |= hits.T
            np.fill_diagonal(hits, False)
        i, j = np.nonzero(hits)
        everyone = ids if alone else np.concatenate([own, ids])
        order = np.argsort(everyone)
        place = np.argsort(order)
        low = everyone[order][_lowest(len(everyone), place[i], place[j if alone else j + len(own)])][place]
        others = hits @ copies if alone else np.concatenate([hits @ copies, weight @ hits])
        some = others > 0
        return pa.table({"id": everyone[some], "others": others[some].astype(np.int64), "low": low[some]})

    columns = ["cluster", "id", "v", "copies", "near"]
    empty = F.array().cast("array<bigint>")
    stored = dealt.join(lists, "id", "left").select(
        *columns, F.coalesce("to", empty).alias("to"), F.lit(True).alias("stored"), F.col("part").alias("graph"), F.explode(F.sequence(F.lit(0), "part")).alias("asking"))
    asking = dealt.where("part < parts - 1").select(
        *columns, empty.alias("to"), F.lit(False).alias("stored"), F.explode(F.sequence(F.col("part") + 1, F.col("parts") - 1)).alias("graph"), F.col("part").alias("asking"))
    return stored.unionByName(asking).groupBy("cluster", "graph", "asking").applyInArrow(search, "id long, others long, low long")


def recall(vectors: DataFrame, links: DataFrame, least: float = 0.95, queries: int = 200) -> float:
    """Links found of up to ``queries`` vectors as a share of those that a comparison with all vectors finds."""
    asked = vectors.orderBy(F.xxhash64("id", F.lit(1))).limit(queries).collect()
    if not asked:
        return 1.0
    ids, q = np.array([r.id for r in asked]), np.array([r.v for r in asked])
    near = lambda rows: [[ids[np.array(r) @ q.T >= least].tolist() for r in rows]]
    true = append_from_text(vectors, F.col("v"), ["id", "copies"], "near array<bigint>", near).select("id", "copies", F.explode("near").alias("q"))
    wanted = true.where("id != q").agg(F.sum("copies")).first()[0]
    found = links.where(F.col("id").isin(ids.tolist())).agg(F.sum("others")).first()[0]
    return (found or 0) / wanted if wanted else 1.0


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", least: float = 0.95, enough: float = 0.98) -> DataFrame:
    """Every row's id with ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked at a cosine of at least ``least``. Vectors that are null, zero, or hold null, infinite or NaN parts
    have no link, nor have those of another length than most. ``component_id`` is the smallest id reachable by links; ``kept``
    holds for that id. Ids are unique whole numbers; a row without one is kept and has no link. While an audit
    against all rows finds a recall below ``enough``, clusters widen; if it stays below 0.9, the job fails.
    """
    raw = F.col(vector).cast("array<double>")
    ok = (F.size(raw) > 0) & F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    top = F.array_max(F.transform(raw, lambda x: F.abs(x)))
    listed = rows.select(F.col(id_col).cast("long").alias("id"), F.when(ok & (top > 0), F.transform(raw, lambda x: x / top)).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    listed = listed.withColumn("length", length).select("id", F.transform("v", lambda x: x / F.col("length")).alias("v"))
    listed = written(listed.withColumn("same", F.when(F.col("v").isNotNull(), F.sha2(F.to_json(F.struct("v")), 256))), "vectors")
    usual = listed.where("v is not null").groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    listed = listed.withColumn("same", F.when(F.col("id").isNotNull() & (F.size("v") == (usual.n if usual else 0)), F.col("same")))
    classes = written(listed.where("same is not null").groupBy("same").agg(F.min(F.struct("id", "v")).alias("s"), F.count("*").alias("copies")), "vector-classes")
    vectors = classes.select(F.col("s.id").alias("id"), F.col("s.v").alias("v"), "copies")
    overlap = 4
    links = written(vector_links(vectors, least, overlap), "vector-links")
    while (found := recall(vectors, links, least)) < enough and overlap < 32:  # the audit asks for wider clusters
        overlap *= 2
        links = written(vector_links(vectors, least, overlap), "vector-links")
    if found < 0.9:
        raise RuntimeError(f"the search finds only {found:.0%} of the links")
    counts = links.groupBy("id").agg(F.sum("others").alias("others"))
    components = connected_components(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    of_class = (
        classes.select("same", F.col("s.id").alias("id"), "copies").join(counts, "id", "left").join(components, "id", "left")
        .select("same", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    )
    return (
        listed.select("id", "same").join(of_class, "same", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).isNull() | (F.col(id_col) == F.col("component_id")))
    )
