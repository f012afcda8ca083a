"""Discovery reads: sources, models, evaluations and coverage, with typed timestamps and sample usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions.times import parse_timestamp
from scorelake.operators.runs import metric_counts

MISSING_SOURCE = "__missing_source__"


def source_of(col: str = "source_name") -> Column:
    """The source of a run: its source name, or a named bucket for runs without one."""
    return F.coalesce(F.col(col), F.lit(MISSING_SOURCE))


def list_sources(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each source with its runs, distinct models and metric rows."""
    return (
        metric_counts(runs.select("evaluation_id", "model_id", "source_name"), metrics)
        .groupBy(source_of().alias("source"))
        .agg(
            F.count("*").alias("runs"),
            F.count_distinct("model_id").alias("models"),
            F.sum("metric_rows").cast("bigint").alias("metrics"),
        )
    )


def list_models(runs: DataFrame, source: str | None = None, developer: str | None = None) -> DataFrame:
    """Models with run and source counts, optionally for one source and one developer."""
    r = runs.withColumn("source", source_of())
    if source is not None:
        r = r.filter(F.col("source") == source)
    if developer is not None:
        r = r.filter(F.col("model_developer") == developer)
    return r.groupBy("model_id").agg(F.count("*").alias("runs"), F.count_distinct("source").alias("sources"))


def metrics_with_source(metrics: DataFrame, runs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Metric rows with their run's source and model (inner join on the run id)."""
    r = runs.select("evaluation_id", "model_id", source_of().alias("source"), *(extra or []))
    return metrics.join(r, "evaluation_id")


def list_evaluations(metrics: DataFrame, runs: DataFrame, source: str | None = None) -> DataFrame:
    """Evaluations per source with metric rows, distinct runs and distinct models."""
    m = metrics_with_source(metrics, runs)
    if source is not None:
        m = m.filter(F.col("source") == source)
    return m.groupBy("source", "evaluation_name").agg(
        F.count("*").alias("metric_rows"),
        F.count_distinct("evaluation_id").alias("runs"),
        F.count_distinct("model_id").alias("models"),
    )


def run_timestamps(runs: DataFrame) -> DataFrame:
    """Typed UTC retrieval, evaluation and ingest times of each run."""
    return runs.select(
        "evaluation_id",
        parse_timestamp(F.col("retrieved_timestamp")).alias("retrieved_at"),
        parse_timestamp(F.col("evaluation_timestamp")).alias("evaluation_timestamp"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )


def model_coverage(runs: DataFrame, metrics: DataFrame, model_id: str) -> DataFrame:
    """The evaluations one model has per source: count, mean score and latest retrieval time."""
    r = runs.filter(F.col("model_id") == model_id)
    times = run_timestamps(r).select("evaluation_id", "retrieved_at")
    m = metrics_with_source(metrics, r.join(times, "evaluation_id"), ["retrieved_at"])
    return m.groupBy("source", "evaluation_name").agg(
        F.count("*").alias("observations"),
        F.avg("score").alias("avg_score"),
        F.max("retrieved_at").alias("last_retrieved_at"),
    )


def multi_source_models(runs: DataFrame) -> DataFrame:
    """Models seen in at least two sources, with the sorted list of those sources."""
    g = runs.groupBy("model_id").agg(F.array_sort(F.collect_set(source_of())).alias("sources"))
    return g.filter(F.size("sources") > 1).select(
        "model_id", F.size("sources").cast("bigint").alias("source_count"), "sources"
    )


def instance_usage(instances: DataFrame) -> DataFrame:
    """Token counts, latency and interaction type of each stored sample."""
    return instances.select(
        "evaluation_id",
        "sample_id",
        "result_join_id",
        "input_tokens",
        "output_tokens",
        "total_tokens",
        "latency_ms",
        "time_to_first_token_ms",
        "interaction_type",
    )


def approx_models_per_source(runs: DataFrame, instances: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct models and distinct samples per source, with exact run counts.

    Samples are first reduced to one mergeable sketch per run (map-side), so only one small row per
    run meets the run table; sketches are then merged per source.
    """
    lg = 12 if rsd >= 0.02 else 14
    per_run = instances.groupBy("evaluation_id").agg(
        F.hll_sketch_agg(F.xxhash64("evaluation_id", "sample_id"), lg).alias("_samples")
    )
    r = runs.select("evaluation_id", "model_id", source_of().alias("source")).join(per_run, "evaluation_id", "left")
    return r.groupBy("source").agg(
        F.count("*").alias("runs"),
        F.approx_count_distinct("model_id", rsd).alias("approx_models"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("_samples", True)), F.lit(0)).alias("approx_samples"),
    )
