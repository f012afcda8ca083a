"""Reads over the serving tables: sizes, top models, linkage integrity, orphans and identifier issues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators import instances as I
from scorelake.operators.frames import check_limit, single_row


def table_stats(runs: DataFrame, metrics: DataFrame, instances: DataFrame) -> DataFrame:
    """Sizes of the three serving tables, distinct models and distinct non-null metric kinds."""
    return single_row(
        runs.agg(F.count("*").alias("evaluation_runs"), F.count_distinct("model_id").alias("models")),
        metrics.agg(F.count("*").alias("evaluation_metrics"), F.count_distinct("metric_kind").alias("metric_kinds")),
        instances.agg(F.count("*").alias("instance_rows")),
    ).select("evaluation_runs", "evaluation_metrics", "models", "metric_kinds", "instance_rows")


def metric_slice(
    metrics: DataFrame,
    runs: DataFrame,
    metric_kind: str | None = None,
    metric_name: str | None = None,
    source_name: str | None = None,
) -> DataFrame:
    """Metric rows joined to their run, with only the filters supplied (exact, case-sensitive).

    The name filter tests coalesce(metric_name, evaluation_name); the kind filter tests the raw kind.
    """
    m = metrics.select(
        "evaluation_id",
        "metric_index",
        F.coalesce("metric_name", "evaluation_name").alias("metric_name"),
        "metric_kind",
        "score",
        "lower_is_better",
    )
    if metric_kind is not None:
        m = m.filter(F.col("metric_kind") == metric_kind)
    if metric_name is not None:
        m = m.filter(F.col("metric_name") == metric_name)
    r = runs.select("evaluation_id", "model_id", "source_name")
    if source_name is not None:
        r = r.filter(F.col("source_name") == source_name)
    return m.join(r, "evaluation_id").select(
        "evaluation_id", "metric_index", "model_id", "source_name", "metric_name", "metric_kind", "score", "lower_is_better"
    )


def top_models(
    metrics: DataFrame,
    runs: DataFrame,
    metric_kind: str | None = None,
    metric_name: str | None = None,
    source_name: str | None = None,
    limit: int = 20,
) -> DataFrame:
    """Mean score per model, source and metric, best first; lower-is-better groups sort ascending."""
    check_limit(limit, 1, 500)
    s = metric_slice(metrics, runs, metric_kind, metric_name, source_name)
    g = s.groupBy(
        "model_id", "source_name", "metric_name", F.coalesce("metric_kind", F.lit("unknown")).alias("metric_kind")
    ).agg(
        F.avg("score").alias("avg_score"),
        F.count("*").alias("observations"),
        F.coalesce(F.bool_or("lower_is_better"), F.lit(False)).alias("lower_is_better"),
    )
    rank_key = F.when(F.col("lower_is_better"), F.col("avg_score")).otherwise(-F.col("avg_score"))
    return g.orderBy(
        rank_key.asc_nulls_last(),
        F.col("model_id").asc_nulls_last(),
        F.col("source_name").asc_nulls_last(),
        F.col("metric_name").asc_nulls_last(),
        F.col("metric_kind").asc_nulls_last(),
    ).limit(limit)


def instances_by_result_id(instances: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stored samples that share run id and non-null result id with a metric; each sample once."""
    m = metrics.filter(F.col("evaluation_result_id").isNotNull()).select("evaluation_id", "evaluation_result_id")
    return instances.join(m, ["evaluation_id", "evaluation_result_id"], "left_semi").select(*I.KEY)


def instances_by_name(instances: DataFrame, metrics: DataFrame) -> DataFrame:
    """Stored samples that share run id and name key with a metric, where either side lacks a result id."""
    m = metrics.select(
        F.col("evaluation_id").alias("_m_eid"),
        F.col("name_join_id").alias("_m_name"),
        F.col("evaluation_result_id").alias("_m_rid"),
    )
    cond = (
        (F.col("evaluation_id") == F.col("_m_eid"))
        & (F.col("name_join_id") == F.col("_m_name"))
        & (F.col("_m_rid").isNull() | F.col("evaluation_result_id").isNull())
    )
    return instances.join(m, cond, "left_semi").select(*I.KEY)


def join_integrity(runs: DataFrame, metrics: DataFrame, instances: DataFrame) -> DataFrame:
    """Eleven counters of how samples link to runs and metrics."""
    st = F.col("evaluation_id_validation_status")
    parts = single_row(
        metrics.agg(
            F.count("*").alias("aggregate_metrics_total"),
            F.count_if(F.col("evaluation_result_id").isNotNull()).alias("aggregate_metrics_with_evaluation_result_id"),
        ),
        runs.agg(F.count_if(F.col("detailed_results_file_key").isNotNull()).alias("aggregate_runs_with_detailed_results")),
        instances.agg(
            F.count("*").alias("instance_rows_total"),
            F.count_if(F.col("evaluation_result_id").isNotNull()).alias("instance_rows_with_evaluation_result_id"),
            F.count_if(st == I.VALIDATED).alias("instance_rows_validated_from_detailed_results"),
            F.count_if(st.isin(*I.FIXED_STATUSES)).alias("instance_rows_repaired_via_detailed_results"),
            F.count_if(st.isin(*I.UNTRUSTED_STATUSES)).alias("instance_rows_without_trusted_file_link_validation"),
        ),
        instances_by_result_id(instances, metrics).agg(F.count("*").alias("instance_rows_joined_by_evaluation_result_id")),
        instances_by_name(instances, metrics).agg(F.count("*").alias("instance_rows_joined_by_name_fallback")),
    )
    return parts.select(
        "aggregate_metrics_total",
        "aggregate_metrics_with_evaluation_result_id",
        "aggregate_runs_with_detailed_results",
        "instance_rows_total",
        "instance_rows_with_evaluation_result_id",
        "instance_rows_validated_from_detailed_results",
        "instance_rows_repaired_via_detailed_results",
        "instance_rows_without_trusted_file_link_validation",
        "instance_rows_joined_by_evaluation_result_id",
        "instance_rows_joined_by_name_fallback",
        (F.col("instance_rows_joined_by_evaluation_result_id") + F.col("instance_rows_joined_by_name_fallback")).alias(
            "instance_rows_joined_to_aggregate"
        ),
    )


def run_coverage(runs: DataFrame, instances: DataFrame) -> DataFrame:
    """Per run that names a sample file: samples stored and samples fixed (aggregated before the join)."""
    per_run = instances.groupBy("evaluation_id").agg(
        F.count("*").alias("ingested_instance_rows"),
        F.count_if(F.col("evaluation_id_validation_status").isin(*I.FIXED_STATUSES)).alias("repaired_instance_rows"),
    )
    r = runs.filter(F.col("detailed_results_file_key").isNotNull()).select(
        "evaluation_id", "source_name", "model_id", "detailed_results_file_path", "detailed_results_total_rows"
    )
    return r.join(per_run, "evaluation_id", "left").select(
        "evaluation_id",
        "source_name",
        "model_id",
        "detailed_results_file_path",
        "detailed_results_total_rows",
        F.coalesce("ingested_instance_rows", F.lit(0)).cast("bigint").alias("ingested_instance_rows"),
        F.coalesce("repaired_instance_rows", F.lit(0)).cast("bigint").alias("repaired_instance_rows"),
    )


MISSING_INSTANCES = "missing_ingested_instances"
REPAIRED_IDS = "repaired_instance_evaluation_id"
PARTIAL_INGEST = "partial_instance_ingest"


def orphan_runs(runs: DataFrame, instances: DataFrame, limit: int = 100) -> DataFrame:
    """Runs whose samples are missing, partial or fixed; missing first, then partial, then fixed."""
    check_limit(limit, 1, 1000)
    cov = run_coverage(runs, instances)
    total = F.col("detailed_results_total_rows")
    ingested = F.col("ingested_instance_rows")
    repaired = F.col("repaired_instance_rows")
    issue = (
        F.when(ingested == 0, F.lit(MISSING_INSTANCES))
        .when(repaired > 0, F.lit(REPAIRED_IDS))
        .when(total.isNotNull() & (ingested < total), F.lit(PARTIAL_INGEST))
    )
    out = cov.withColumns(
        {
            "missing_instance_rows": F.when(total.isNotNull(), F.greatest(total - ingested, F.lit(0))).cast("bigint"),
            "issue_type": issue,
        }
    ).filter(F.col("issue_type").isNotNull())
    severity = F.when(F.col("issue_type") == MISSING_INSTANCES, 0).when(F.col("issue_type") == PARTIAL_INGEST, 1).otherwise(2)
    return out.orderBy(severity, F.col("evaluation_id")).limit(limit).select(
        "evaluation_id",
        "source_name",
        "model_id",
        "detailed_results_file_path",
        "detailed_results_total_rows",
        "ingested_instance_rows",
        "missing_instance_rows",
        "repaired_instance_rows",
        "issue_type",
    )


def identifier_summary(metrics: DataFrame, instances: DataFrame) -> DataFrame:
    """Seven counters of missing identifiers and untrusted links."""
    st = F.col("evaluation_id_validation_status")
    return single_row(
        metrics.agg(
            F.count_if(F.col("evaluation_result_id").isNull()).alias("aggregate_metrics_missing_evaluation_result_id"),
            F.count_if(F.col("metric_id").isNull()).alias("aggregate_metrics_missing_metric_id"),
            F.count_if(F.col("metric_kind").isNull()).alias("aggregate_metrics_missing_metric_kind"),
        ),
        instances.agg(
            F.count_if(F.col("evaluation_result_id").isNull()).alias("instance_rows_missing_evaluation_result_id"),
            F.count_if(st == I.REPAIRED).alias("instance_rows_repaired_evaluation_id"),
            F.count_if(st == I.FILLED).alias("instance_rows_filled_evaluation_id_from_file_link"),
            F.count_if(st.isin(*I.UNTRUSTED_STATUSES)).alias("instance_rows_without_trusted_file_link_validation"),
        ),
    )


def _example_columns() -> list:
    return [
        "ingest_source_path",
        "sample_id",
        "evaluation_name",
        "model_id",
        "original_evaluation_id",
        F.col("evaluation_id").alias("stored_evaluation_id"),
        "evaluation_id_validation_status",
    ]


def repaired_instance_examples(instances: DataFrame, limit: int = 50) -> DataFrame:
    """Samples whose run id was repaired or filled, by path, sample id and stored id."""
    check_limit(limit, 1, 500)
    return (
        instances.filter(F.col("evaluation_id_validation_status").isin(*I.FIXED_STATUSES))
        .orderBy("ingest_source_path", "sample_id", "evaluation_id")
        .limit(limit)
        .select(*_example_columns())
    )


def unvalidated_instance_examples(instances: DataFrame, limit: int = 50) -> DataFrame:
    """Samples whose run id could not be trusted: ambiguous first, then unvalidated, then legacy."""
    check_limit(limit, 1, 500)
    st = F.col("evaluation_id_validation_status")
    worst = F.when(st == I.AMBIGUOUS_LINK, 0).when(st == I.UNVALIDATED, 1).otherwise(2)
    return (
        instances.filter(st.isin(*I.UNTRUSTED_STATUSES))
        .orderBy(worst, "ingest_source_path", "sample_id", "evaluation_id")
        .limit(limit)
        .select(*_example_columns())
    )


def aggregate_metric_examples(metrics: DataFrame, limit: int = 50) -> DataFrame:
    """Metric rows missing a result id, metric id or kind, by run id and index."""
    check_limit(limit, 1, 500)
    missing = F.col("evaluation_result_id").isNull() | F.col("metric_id").isNull() | F.col("metric_kind").isNull()
    return (
        metrics.filter(missing)
        .orderBy("evaluation_id", "metric_index")
        .limit(limit)
        .select("evaluation_id", "metric_index", "evaluation_name", "metric_id", "metric_name", "metric_kind")
    )


def landing_quality_by_batch(parsed_runs: DataFrame, parsed_samples: DataFrame, linked: DataFrame) -> DataFrame:
    """Per landing batch: run lines received and rejected, and how the batch's samples linked (before de-duplication)."""
    st = F.col("evaluation_id_validation_status")
    ok = F.col("required_ok")
    runs = parsed_runs.groupBy("batch").agg(
        F.count("*").alias("run_lines_total"), F.count_if(F.col("reject_reason").isNotNull()).alias("run_lines_rejected")
    )
    lines = parsed_samples.groupBy("batch").agg(
        F.count("*").alias("sample_lines_total"), F.count_if(F.col("line_reject").isNotNull()).alias("_bad_lines")
    )
    rows = linked.groupBy("batch").agg(
        F.count_if(ok & (st == I.VALIDATED)).alias("sample_rows_validated"),
        F.count_if(ok & st.isin(*I.FIXED_STATUSES)).alias("sample_rows_fixed"),
        F.count_if(ok & st.isin(I.AMBIGUOUS_LINK, I.UNVALIDATED)).alias("sample_rows_untrusted"),
        F.count_if(~ok).alias("_incomplete"),
    )
    counts = [
        "run_lines_total", "run_lines_rejected", "sample_lines_total", "sample_rows_validated", "sample_rows_fixed",
        "sample_rows_untrusted", "_bad_lines", "_incomplete",
    ]
    stacked = runs.unionByName(lines, allowMissingColumns=True).unionByName(rows, allowMissingColumns=True)
    g = stacked.groupBy("batch").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return g.select(
        F.col("batch").cast("int").alias("batch"),
        *counts[:6],
        (F.col("_bad_lines") + F.col("_incomplete")).alias("sample_lines_rejected"),
    )
