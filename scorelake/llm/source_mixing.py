"""Interleaving sources so that every prefix of the corpus holds them in their target proportions.

The documents of a source, in a seeded random order, are cut into blocks of equal size. If a source owns the fraction w of
all slots, its block number i may run from slot i / w and must have run by slot (i + 1) / w.

Sources are split in two groups of similar weight, these again, and so on. Within a pair of groups a block is due halfway
between its release and its deadline, and the earliest due block runs first. Its slot is then its own number plus the
number of blocks of the other group that are due before it, which is a division: no schedule is worked out slot by slot,
and nothing repeats or is rounded to a cycle.

A pair strays at most half a slot from its exact shares, and a group passes on at most two thirds of what it strayed itself,
as no group of several sources outweighs its partner more than two to one. So a source is always less than
1/2 + 2/3 * 1/2 + 4/9 * 1/2 + ... + 1/2 = 2 slots off. A slot holds half a block: the gap stays below one block for any
number of sources and slots. When a source runs out, its slots stay empty and the others go on in their proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scorelake.session import written

#: Parts into which the documents of a source are dealt while they are numbered, so that no source is one task's work.
PARTS = 8192
#: Weights are whole numbers of this part of their sum.
UNITS = 2**30


def smoothed_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights from source sizes: size to the power ``exponent`` (1 keeps the proportions, 0 makes them equal)."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def _halved(groups: DataFrame) -> DataFrame:
    """Splits every group of several sources, heaviest first, where its weight is halved best."""
    group = Window.partitionBy("group")
    so_far = group.orderBy(F.desc("units"), "source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = groups.withColumns({"all": F.sum("units").over(group), "first": 2 * F.sum("units").over(so_far) - F.col("units") < F.sum("units").over(group), "members": F.count("*").over(group)})
    sums = sums.withColumn("left", F.sum(F.when(F.col("first"), F.col("units"))).over(group))
    own = F.when(F.col("first"), F.col("left")).otherwise(F.col("all") - F.col("left"))
    split = F.struct(own.alias("own"), (F.col("all") - own).alias("other"), F.col("first").cast("long").alias("first"))
    several = F.col("members") > 1
    return sums.select(
        "source", "units", F.when(several, F.concat("group", F.col("first").cast("int").cast("string"))).otherwise(F.col("group")).alias("group"),
        F.when(several, F.array_prepend("splits", split)).otherwise(F.col("splits")).alias("splits"))


def pairings(weights: DataFrame) -> DataFrame:
    """Every source with its ``splits``: the weights of its group and of the partner group, from the last split to the first.

    ``weights`` has source and weight; repeated names add up. A weight that is null or not positive raises an error.
    """
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(F.raise_error(F.lit("a source's weight must be positive")))
    named = weights.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.sum(weight.cast("double")).alias("weight"))
    units = F.greatest(F.round(F.col("weight") / F.sum("weight").over(Window.partitionBy()) * UNITS).cast("long"), F.lit(1))
    groups = named.select("source", units.alias("units"), F.lit("").alias("group"), F.array().cast("array<struct<own:long,other:long,first:long>>").alias("splits"))
    while True:
        for _ in range(4):
            groups = _halved(groups)
        groups = written(groups, "source-groups")
        if groups.groupBy("group").count().where("count > 1").isEmpty():
            return groups.select("source", "splits")


def slot_of(block: Column, splits: Column) -> Column:
    """The slot of a source's block, both numbered from 0. In a pair, blocks due at once run in the order of the groups."""
    div = lambda a, b: F.call_function("div", a, b)

    def merged(at: Column, s: Column) -> Column:
        due = 2 * at + 1  # in halves of a block; the other group's blocks due earlier are counted without large products
        return at + div(div(due, s.own) * s.other + div(due % s.own * s.other - s.first + s.own, s.own), F.lit(2))

    return F.aggregate(splits, block.cast("long"), merged)


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", source: str = "source",
                size: Column | None = None, block_size: int = 100_000, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` with its ``mix_slot`` and ``mix_place``; ordered by both, the corpus is mixed.

    ``size`` is what a document adds to its block (default 1; a size below 1 or null counts as 1), ``block_size`` the
    size of a block, of which a slot holds half; a document belongs to the slot in which it starts. ``weights`` has source and weight (default:
    smoothed sizes); it must name every source. A null source counts as the source ''. Existing columns of the two
    names are replaced.
    """
    docs = docs.drop("mix_slot", "mix_place")
    amount = F.greatest(F.coalesce(size if size is not None else F.lit(1), F.lit(1)).cast("long"), F.lit(1))
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"), F.coalesce(F.col(source), F.lit("")).alias("source"), amount.alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"), F.col(id_col).alias("id"),
    ).withColumn("part", F.pmod(F.shiftright("key", 40), F.lit(PARTS)))
    parts = written(keyed.groupBy("source", "part").agg(F.sum("size").alias("size")), "source-parts")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("source", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    if weights is None:
        weights = smoothed_weights(parts.groupBy("source").agg(F.sum("size").alias("size")))
    no_weight = F.raise_error(F.lit("a source has no weight")).cast("array<struct<own:long,other:long,first:long>>")
    starts = starts.join(pairings(weights), "source", "left").withColumn("splits", F.coalesce("splits", no_weight))
    inside = Window.partitionBy("source", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slot_size = max(block_size // 2, 1)
    placed = keyed.join(starts, ["source", "part"]).withColumn("at", F.col("start") + F.sum("size").over(inside) - F.col("size"))
    return placed.select(
        "doc.*", slot_of(F.floor(F.col("at") / slot_size), F.col("splits")).alias("mix_slot"), (F.col("at") % slot_size).alias("mix_place"))


def mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The same rows and columns, written out in mixed order."""
    return mix_sources(docs, **options).orderBy("mix_slot", "mix_place").drop("mix_slot", "mix_place")
