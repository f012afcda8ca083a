"""DuckDB statements that state what some jobs return, as independent checks of the Spark jobs.

Each statement reads the landed tables registered as views under their own names (run_lines, board_files,
...) and returns the job's columns. The statements sit beside the operators as `<what it computes>.sql`.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# Job name -> statement file.
STATEMENTS = {
    "run_rejects": "rejected_run_lines",
    "summary_file_selection": "selected_summary_files",
    "evaluation_runs": "run_table",
    "sample_file_links": "sample_file_claims",
    "evaluation_metrics": "metric_table",
    "list_sources": "source_counts",
    "top_models": "best_models",
    "list_evaluations": "evaluation_counts",
    "list_models": "model_counts",
    "canonical_models": "aliased_models",
    "canonical_metrics": "registry_matches",
    "percentile_scores": "model_percentiles",
    "instance_records": "sample_records",
    "multi_source_models": "multi_source_model_list",
    "aggregate_ingest_report": "ingest_counters",
    "zscore_scores": "model_zscores",
    "score_outliers": "score_outlier_rows",
    "instance_evaluations": "instance_table",
    "run_coverage": "run_sample_coverage",
    "identifier_summary": "identifier_counts",
    "instances_by_result_id": "result_id_matches",
    "instances_by_name": "name_matches",
    "join_integrity": "link_counters",
    "instance_ingest_report": "file_ingest_counters",
    "table_stats": "serving_table_sizes",
    "orphan_runs": "sample_issue_runs",
    "instance_usage": "sample_usage",
    "aggregate_metric_examples": "metric_id_gaps",
    "run_timestamps": "run_times",
    "model_coverage": "busiest_model_coverage",
    "oriented_scores": "oriented_metric_scores",
    "name_collisions": "conflicting_names",
    "landing_quality_by_batch": "batch_landing_quality",
}

# Statements that read another statement's result as a view: statement -> {view name: statement}. A statement
# may also be given as (statement, {view name: statement}) to bind the views it reads differently.
WINNERS = {"winning_run_records": "winning_run_records"}
WITH_METRIC_TABLE = {**WINNERS, "evaluation_metrics": "metric_table"}
WITH_METRIC_ROWS = {**WINNERS, "metric_rows": "metric_rows"}
USES = {
    "run_table": WINNERS,
    "metric_rows": WINNERS,
    "metric_table": WITH_METRIC_ROWS,
    "sample_file_claims": {"evaluation_runs": "run_table"},
    "source_counts": WITH_METRIC_TABLE,
    "best_models": WITH_METRIC_TABLE,
    "evaluation_counts": WITH_METRIC_TABLE,
    "model_counts": WINNERS,
    "aliased_models": WINNERS,
    "registry_matches": WITH_METRIC_ROWS,
    "model_percentiles": {**WITH_METRIC_ROWS, "registry_matches": "registry_matches"},
    "model_zscores": {**WITH_METRIC_ROWS, "registry_matches": "registry_matches"},
    "score_outlier_rows": {"model_zscores": "model_zscores"},
    "sample_records": {"sample_record_rows": "sample_record_rows"},
    "linked_sample_rows": {"sample_record_rows": "sample_record_rows", "sample_file_claims": "sample_file_claims"},
    "instance_rows": {"linked_sample_rows": "linked_sample_rows"},
    "file_ingest_counters": {"linked_sample_rows": "linked_sample_rows", "sample_file_claims": "sample_file_claims"},
    "serving_table_sizes": {"evaluation_runs": "run_table", "metric_rows": "metric_rows", "instance_rows": "instance_rows"},
    "sample_usage": {"instance_rows": "instance_rows"},
    "run_times": WINNERS,
    "oriented_metric_scores": WITH_METRIC_ROWS,
    "conflicting_names": WITH_METRIC_ROWS,
    "batch_landing_quality": {
        "sample_record_rows": "sample_record_rows",
        "sample_file_claims": "sample_file_claims",
        "accepted_run_records": "accepted_run_records",
    },
    "busiest_model_coverage": {**WITH_METRIC_ROWS, "run_times": "run_times"},
    "metric_id_gaps": WITH_METRIC_ROWS,
    "sample_issue_runs": {
        "run_sample_coverage": "run_sample_coverage",
        "winning_run_records": "winning_run_records",
        "evaluation_runs": "run_table",
    },
    "instance_table": {"instance_rows": "instance_rows"},
    "run_sample_coverage": {"instance_rows": "instance_rows", "evaluation_runs": "run_table"},
    "identifier_counts": {"instance_rows": "instance_rows", "metric_rows": "metric_rows"},
    "result_id_matches": {"instance_rows": "instance_rows", "metric_rows": "metric_rows"},
    "name_matches": {"instance_rows": "instance_rows", "metric_rows": "metric_rows"},
    "link_counters": {
        "instance_rows": "instance_rows",
        "metric_rows": "metric_rows",
        "evaluation_runs": "run_table",
        "result_id_matches": "result_id_matches",
        "name_matches": "name_matches",
    },
    "winning_run_records": {"accepted_run_records": "accepted_run_records"},
    "multi_source_model_list": WINNERS,
    "ingest_counters": {
        "accepted_run_records": "accepted_run_records",
        "accepted_metric_rows": ("metric_rows", {"winning_run_records": "accepted_winners_view"}),
    },
    "accepted_winners_view": {"accepted_run_records": "accepted_run_records"},
}


def statement(name: str, bind: dict | None = None) -> str:
    """The SQL text of a statement file in this folder (without the .sql suffix), with the statements it
    reads placed in front as named subqueries; `bind` replaces some of those statements."""
    body = (HERE / f"{name}.sql").read_text(encoding="utf-8")
    uses = {**USES.get(name, {}), **{k: v for k, v in (bind or {}).items() if k in USES.get(name, {})}}
    if not uses:
        return body

    def text(dep) -> str:
        return statement(dep[0], dep[1]) if isinstance(dep, tuple) else statement(dep)

    views = ",\n".join(f"{view} AS (\n{text(dep)}\n)" for view, dep in uses.items())
    return f"WITH {views}\nSELECT * FROM (\n{body}\n)"
