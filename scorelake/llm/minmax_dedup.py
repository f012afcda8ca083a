"""Near-duplicate texts by min-max hashing of word shingles.

Each hash function gives two values of a signature, the smallest and the largest hash of a text's shingles. Both agree
between two texts with a probability equal to their Jaccard similarity, so half as many functions fill a signature, and
their estimates vary less. Bands of five values bring similar texts into shared buckets; at a similarity of 0.8 one of
the 25 bands agrees in 99.995 % of cases. Links are confirmed on the full shingle sets.

Texts with equal shingle sets count as one until the end. In a bucket, texts are first compared with its smallest id
and with a member picked at random, which links the bulk of large groups at a cost in proportion to their size.
What is left apart is compared with all others of its bucket on full sets, in slices of bounded size; only links leave the
slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.components import connected_components
from scorelake.llm.stages import append_from_text
from scorelake.session import written

FUNCTIONS, BANDS, ROWS = 64, 25, 5
_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(0, 2**63, FUNCTIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, FUNCTIONS, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Members of a bucket that one task compares at once, and their shingles; more only for a single longer text.
SLICE, VOLUME = 1000, 1_000_000


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words, A to Z in lower case; a shorter text is one run."""
    parts = text.lower().split()
    if not parts:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    n = max(len(h) - words + 1, 1)
    out = np.full(n, len(h) if len(h) < words else words, np.uint64)
    for k in range(min(words, len(h))):
        out = (out ^ h[k:k + n]) * _ODD
        out ^= out >> np.uint64(32)
    return np.unique(out)


def band_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """Min-max signatures of non-empty sets, folded into one hash a band."""
    flat, starts = np.concatenate(sets), np.cumsum([0] + [len(s) for s in sets[:-1]])
    low, high = np.empty((2, FUNCTIONS, len(sets)), np.uint64)
    for k in range(FUNCTIONS):
        v = flat * _FACTORS[k] + _SHIFTS[k]
        v ^= v >> np.uint64(31)
        low[k], high[k] = np.minimum.reduceat(v, starts), np.maximum.reduceat(v, starts)
    signature = np.concatenate([low, high])[:BANDS * ROWS].reshape(BANDS, ROWS, len(sets))
    out = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), 1)
    for r in range(ROWS):
        out = (out ^ signature[:, r]) * _ODD
        out ^= out >> np.uint64(29)
    return out.T.view(np.int64)


def _body(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` in 100 of their union."""
    one, other = sets.select(F.col("id").alias("a"), F.col("items").alias("x")), sets.select(F.col("id").alias("b"), F.col("items").alias("y"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                p, q = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([p, q])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                rows.append(100 * same >= percent * (len(p) + len(q) - same))
            yield batch.select(["a", "b"]).filter(pa.array(rows, pa.bool_()))

    return pairs.join(one, "a").join(other, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _shared(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many values each of the sets ``i`` has in common with each other one of the sets ``j``."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[column] > 1
    owner, column = owner[common], (np.cumsum(times > 1) - 1)[column[common]]
    out = np.zeros((len(i), len(j)))
    for start in range(0, int(column.max(initial=-1)) + 1, 4096):
        here = (column >= start) & (column < start + 4096)
        marks = np.zeros((len(sets), 4096), np.float32)
        marks[owner[here], column[here] - start] = 1
        out += marks[i] @ marks[j].T
    return out


def similar(sets: list[np.ndarray], i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether each of the sets ``i`` shares at least ``percent`` in 100 of its union with each of the sets ``j``; a set never meets itself."""
    n, both = np.array([len(x) for x in sets]), _shared(sets, i, j)
    return 100 * both >= percent * (n[i][:, None] + n[j] - both)


def _apart(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components within a bucket: all of the smaller components against the whole bucket.

    ``members`` has band, id, component and n (set size). The bucket is dealt out in slices, the smaller components in
    parts, and every slice meets every part. With few texts left apart, the rest of the bucket is sent only once.
    """
    per = members.groupBy("band", "component").agg(F.count("*").alias("m"), F.sum("n").alias("volume"))
    main = per.groupBy("band").agg(F.max(F.struct("m", "component", "volume")).alias("top"), F.sum("m").alias("m"), F.sum("volume").alias("volume"), F.count("*").alias("components"))
    pieces = lambda m, volume: F.ceil(F.greatest(m / SLICE, volume / VOLUME)).cast("int")
    dealt = main.where("components > 1").select(
        "band", F.col("top.component").alias("largest"), pieces(F.col("m"), F.col("volume")).alias("slices"),
        pieces(F.col("m") - F.col("top.m"), F.col("volume") - F.col("top.volume")).alias("parts"))
    rows = members.join(dealt, "band").join(sets, "id")
    own = lambda count: F.pmod(F.xxhash64("id", F.lit(count)), F.col(count)).cast("int")
    each = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    many = rows.select("band", own("slices").alias("slice"), each("parts").alias("part"), "id", "component", "items", F.lit(False).alias("few"))
    less = rows.where("component != largest").select("band", each("slices").alias("slice"), own("parts").alias("part"), "id", "component", "items", F.lit(True).alias("few"))

    def run(group: pa.Table) -> pa.Table:
        ids, component, few = (group[c].to_numpy() for c in ("id", "component", "few"))
        i, j = np.flatnonzero(few), np.flatnonzero(~few)
        texts = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["items"]]
        p, q = np.nonzero((component[i][:, None] != component[j]) & similar(texts, i, j, percent))
        return pa.table({"a": np.maximum(ids[i][p], ids[j][q]), "b": np.minimum(ids[i][p], ids[j][q])})

    return many.unionAll(less).groupBy("band", "slice", "part").applyInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Every row's id with ``n_shingles``, ``component_id`` and ``kept``.

    A shingle is a run of ``words`` words. Two texts are linked if their shingle sets share at least ``percent`` (80 or
    more) in 100 of their union; ``component_id`` is the smallest id reachable by links, and ``kept`` holds for that id. Null texts and texts without
    words have no shingles and no link. Ids are whole numbers; rows that repeat an id get the same component. A row
    without an id is kept and has no link and no component.
    """

    def sketch(texts: list[bytes]) -> list:
        sets = [shingles(t, words) for t in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        bands: list = [None] * len(sets)
        for i, b in zip(full, band_hashes([sets[i] for i in full]) if full else []):
            bands[i] = b
        return [[len(s) for s in sets], [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], bands]

    listed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = written(append_from_text(listed, _body("text"), ["id"], "n long, same binary, bands array<long>", sketch), "sketches")
    classes = written(sketches.where("same is not null AND id is not null").groupBy("same").agg(F.min(F.struct("id", "n", "bands")).alias("s")), "text-classes")
    placed = classes.select(F.col("s.id").alias("id"), F.col("s.n").alias("n"), F.explode("s.bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count("*").alias("m")).where("m > 1").select("band")
    members = written(placed.join(shared, "band"), "buckets")
    taking_part = members.select("id").distinct()
    sets = written(append_from_text(listed.join(taking_part, "id"), _body("text"), ["id"], "items binary",
                                    lambda texts: [[shingles(t, words).tobytes() for t in texts]]), "shingle-sets")
    centres = members.groupBy("band").agg(F.min("id").alias("c"), F.min_by("id", F.xxhash64("id", "band")).alias("d"))
    first = members.join(centres, "band").select("id", F.explode(F.array("c", "d")).alias("c")).where("id != c")
    tested = first.select(F.greatest("id", "c").alias("a"), F.least("id", "c").alias("b")).distinct()
    links = written(_verified(tested, sets, percent), "found-links")
    components = connected_components(links)
    labelled = members.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    rest = written(_apart(labelled, sets, percent), "found-links")
    if not rest.isEmpty():
        components = connected_components(links.unionAll(rest))
    of_class = classes.select("same", F.col("s.id").alias("id")).join(components, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    return (
        sketches.select("id", "n", F.when(F.col("id").isNotNull(), F.col("same")).alias("same")).join(of_class, "same", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).isNull() | (F.col(id_col) == F.col("component_id")))
    )
