"""Canonical names: attach the metric registry to metric rows and the alias table to runs.

Both reference tables are small dimension tables of fixed size; they are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions import text
from scorelake.operators.discovery import source_of
from scorelake.operators.frames import broadcast_if_small

MATCH_ID = "metric_id"
MATCH_NAME = "name"
MATCH_NONE = "none"

REGISTRY_FIELDS = ["canonical_name", "family", "lower_is_better", "min_score", "max_score", "verified"]


def canonical_metrics(metrics: DataFrame, runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Every metric row with its registry match: by metric id first, else by normalized name and source.

    A source-specific registry row beats a source-less one, then the smallest registry_id wins. Bounds
    are copied only from verified registry rows. The registry is first reduced to one row for each name and
    source, so metric rows meet it in broadcast joins that neither multiply nor shuffle them.
    """
    reg = broadcast_if_small(registry)
    m = metrics.join(runs.select("evaluation_id", "model_id", source_of().alias("source")), "evaluation_id", "left")

    by_id = (
        reg.filter(F.col("metric_id").isNotNull())
        .groupBy(F.col("metric_id").alias("_rid_metric"))
        .agg(F.min("registry_id").alias("_id_match"))
    )
    by_id = broadcast_if_small(by_id)
    m = m.join(by_id, m["metric_id"] == by_id["_rid_metric"], "left").drop("_rid_metric")

    names = reg.select("registry_id", text.name_join_id(F.col("evaluation_name")).alias("name_join_id"), F.col("source_name").alias("source"))
    of_source = names.filter("source IS NOT NULL").groupBy("name_join_id", "source").agg(F.min("registry_id").alias("_of_source"))
    of_any = names.filter("source IS NULL").groupBy("name_join_id").agg(F.min("registry_id").alias("_of_any"))
    m = m.join(broadcast_if_small(of_source), ["name_join_id", "source"], "left").join(broadcast_if_small(of_any), "name_join_id", "left")
    m = m.withColumn("_name_match", F.coalesce("_of_source", "_of_any")).drop("_of_source", "_of_any")

    chosen = F.coalesce("_id_match", "_name_match")
    m = m.withColumns(
        {
            "registry_id": chosen,
            "match": F.when(F.col("_id_match").isNotNull(), F.lit(MATCH_ID))
            .when(F.col("_name_match").isNotNull(), F.lit(MATCH_NAME))
            .otherwise(F.lit(MATCH_NONE)),
        }
    ).drop("_id_match", "_name_match")
    fields = reg.select(
        F.col("registry_id").alias("_reg_id"),
        F.col("canonical_name"),
        F.col("family"),
        F.col("lower_is_better").alias("registry_lower_is_better"),
        F.when(F.col("verified"), F.col("min_score")).alias("registry_min_score"),
        F.when(F.col("verified"), F.col("max_score")).alias("registry_max_score"),
        F.col("verified").alias("registry_verified"),
    )
    return m.join(fields, F.col("registry_id") == F.col("_reg_id"), "left").drop("_reg_id")


def canonical_metrics_view(cm: DataFrame) -> DataFrame:
    return cm.select(
        "evaluation_id",
        "metric_index",
        "registry_id",
        "match",
        "canonical_name",
        "family",
        F.col("registry_lower_is_better").alias("lower_is_better"),
        F.col("registry_min_score").alias("min_score"),
        F.col("registry_max_score").alias("max_score"),
    )


def canonical_models(runs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every run with a canonical model id: the alias target when its model id is an alias, else its own."""
    a = broadcast_if_small(aliases.select(F.col("alias"), F.col("canonical_model_id").alias("_target")))
    return runs.join(a, runs["model_id"] == a["alias"], "left").select(
        *runs.columns,
        F.coalesce("_target", "model_id").alias("canonical_model_id"),
        F.col("_target").isNotNull().alias("aliased"),
    )
