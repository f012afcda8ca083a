"""Content identity of run records: re-scrape de-duplication, conflict quarantine and schema conformance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions import text
from scorelake.functions import variant as V
from scorelake.functions.times import parse_timestamp
from scorelake.operators import instances as I
from scorelake.operators import runs as R

# Top-level fields that do not belong to a record's content.
VOLATILE_FIELDS = ["evaluation_id", "retrieved_timestamp", "detailed_evaluation_results", "dedupe_identity"]


def content_identity(v: Column) -> Column:
    """The run fingerprint when one is given, else a hash of the record by value."""
    fingerprint = text.blank_to_null(V.get_str(v, "$.dedupe_identity.run_fingerprint"))
    return F.coalesce(F.concat(F.lit("fp:"), fingerprint), F.concat(F.lit("sha256:"), content_hash(v)))


def content_hash(v: Column) -> Column:
    """A hash of the record by value.

    By value means: all top-level fields except the volatile ones, each as canonical JSON (keys sorted at
    every depth). A list of evaluation_results is compared as a multiset (its elements sorted).
    """
    fields = F.try_variant_get(v, "$", "map<string,variant>")
    result_list = lambda k, x: (k == "evaluation_results") & V.json_type(x).startswith("ARRAY<")
    kept = F.map_filter(fields, lambda k, x: ~k.isin(*VOLATILE_FIELDS) & ~result_list(k, x))
    rest = F.array_sort(F.transform(F.map_entries(kept), lambda e: F.concat(e["key"], F.lit("="), F.to_json(e["value"]))))
    results = F.array_sort(
        F.transform(F.try_variant_get(v, "$.evaluation_results", "array<variant>"), lambda x: F.to_json(x))
    )
    return F.sha2(
        F.concat_ws("\n", F.array_join(rest, "\n"), F.lit("results:"), F.coalesce(F.array_join(results, "\n"), F.lit("-"))),
        256,
    )


def dedupe_runs(winners: DataFrame) -> DataFrame:
    """Per content identity keep the earliest retrieved run (then the smallest id); flag the others."""
    rec = R.with_record(winners) if "v" not in winners.columns else winners
    keyed = rec.select(
        "evaluation_id",
        content_identity(F.col("v")).alias("_identity"),
        parse_timestamp(V.get_str(F.col("v"), "$.retrieved_timestamp")).alias("_at"),
    )
    first = keyed.groupBy("_identity").agg(
        F.min(F.struct(F.col("_at").isNull().alias("_late"), F.col("_at"), F.col("evaluation_id"))).alias("_k")
    )
    return keyed.join(first, "_identity").select(
        "evaluation_id",
        (F.col("evaluation_id") == F.col("_k.evaluation_id")).alias("kept"),
        F.col("_k.evaluation_id").alias("kept_evaluation_id"),
    )


def first_records(accepted: DataFrame) -> DataFrame:
    """The first record of each run id to arrive."""
    first = accepted.groupBy("evaluation_id").agg(F.min(R.arrival()).alias("_f")).select(F.col("_f.line_id").alias("line_id"))
    return accepted.join(first, "line_id", "left_semi")


def claims_of_kept_runs(runs: DataFrame, copies: DataFrame) -> DataFrame:
    """The sample files that runs name, each file for the kept run of the naming run's content.

    A file that only copies of one run name has one claim, so it links to the kept run and is not ambiguous.
    """
    return runs.join(copies, "evaluation_id").select(F.col("kept_evaluation_id").alias("evaluation_id"), "detailed_results_file_key").distinct()


def copy_report(runs: DataFrame, metrics: DataFrame, instances: DataFrame, copies: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Per kept run: its other copies, the quarantined records of any of them, its metrics and its trusted samples."""
    kept = F.col("kept_evaluation_id").alias("evaluation_id")
    counts = [
        copies.groupBy(kept).agg((F.count("*") - 1).alias("copies")),
        conflicts.join(copies, "evaluation_id").groupBy(kept).agg(F.count("*").alias("quarantined")),
        instances.filter(F.col("evaluation_id_validation_status").isin(*I.TRUSTED_STATUSES)).groupBy("evaluation_id").agg(F.count("*").alias("sample_rows")),
    ]
    report = reduce(lambda rows, count: rows.join(count, "evaluation_id", "left"), counts, R.metric_counts(runs, metrics))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return report.select("evaluation_id", "model_id", *map(number, ["copies", "quarantined", "metric_rows", "sample_rows"]))


def quarantine_conflicts(accepted: DataFrame) -> DataFrame:
    """Records that reuse a run id already stored with different content.

    The first record of each id (arrival order) is the stored one; a later record with the same content
    is a duplicate and dropped, one with different content is set aside with the stored record's line id. Content is
    compared by value: a copy that keeps its fingerprint but changes a score is a conflict.
    """
    rec = R.with_record(accepted).withColumn("_identity", content_hash(F.col("v"))).select(
        "line_id", "evaluation_id", "_identity", "landed_at", "file_path", "line_no"
    )
    first = rec.groupBy("evaluation_id").agg(
        F.min(F.struct(R.arrival(), F.col("_identity"))).alias("_f")
    ).select("evaluation_id", F.col("_f.col1.line_id").alias("stored_line_id"), F.col("_f._identity").alias("_stored"))
    return rec.join(first, "evaluation_id").filter(
        (F.col("line_id") != F.col("stored_line_id")) & (F.col("_identity") != F.col("_stored"))
    ).select("line_id", "evaluation_id", "stored_line_id")


def conform_records(accepted: DataFrame) -> DataFrame:
    """Schema-compatible view of each accepted record.

    Library name and version default to 'unknown'; non-string additional_details values become compact
    sorted JSON; null uncertainties are counted as removed.
    """
    rec = R.with_record(accepted)
    v = F.col("v")
    details = F.try_variant_get(v, "$.model_info.additional_details", "map<string,variant>")
    as_text = F.transform_values(
        details, lambda k, x: F.when(V.is_string(x), F.try_variant_get(x, "$", "string")).otherwise(F.to_json(x))
    )
    sorted_details = F.map_from_entries(F.array_sort(F.map_entries(as_text)))
    results = F.try_variant_get(v, "$.evaluation_results", "array<variant>")
    null_uncertainty = F.filter(
        results, lambda r: F.coalesce(F.is_variant_null(F.try_variant_get(r, "$.score_details.uncertainty", "variant")), F.lit(False))
    )

    def default_unknown(c: Column) -> Column:
        return F.coalesce(text.blank_to_null(c), F.lit("unknown"))

    return rec.select(
        "line_id",
        "evaluation_id",
        default_unknown(V.get_str(v, "$.eval_library.name")).alias("eval_library_name"),
        default_unknown(V.get_str(v, "$.eval_library.version")).alias("eval_library_version"),
        F.when(details.isNotNull(), F.to_json(sorted_details)).alias("details_json"),
        F.coalesce(F.size(null_uncertainty), F.lit(0)).cast("int").alias("uncertainty_removed"),
    )
