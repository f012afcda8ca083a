"""Aggregate ingest: landed run lines to the run and metric tables.

A run line holds one JSON record: one evaluation run of one model with a list of results. Lines are
parsed once into a variant, classified (accepted, or rejected with a reason), and among accepted records
with the same run id the last to arrive wins and replaces the run and all of its metrics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions import keys, text
from scorelake.functions import variant as V
from scorelake.functions.times import parse_timestamp

# Reject reasons, in the order they are tested.
BLANK_LINE = "blank_line"
INVALID_JSON = "invalid_json"
NOT_OBJECT = "not_object"
MISSING_EVALUATION_ID = "missing_evaluation_id"
MISSING_MODEL_ID = "missing_model_id"

LANDING_COLUMNS = ["line_id", "file_path", "line_no", "batch", "landed_at"]
INT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def arrival(prefix: str = "") -> Column:
    """Arrival order of a landed line: landed_at, then file_path, then line_no (line_id breaks exact ties)."""
    return F.struct(
        F.col(prefix + "landed_at").alias("landed_at"),
        F.col(prefix + "file_path").alias("file_path"),
        F.col(prefix + "line_no").alias("line_no"),
        F.col(prefix + "line_id").alias("line_id"),
    )


def parse_run_lines(lines: DataFrame) -> DataFrame:
    """Parse and classify each line in one projection (the JSON is parsed once per line).

    Adds typed `evaluation_id` and `model_id` (trimmed), `reject_reason` (NULL when accepted) and
    `usable_results` (results that will become metric rows). The raw `line` is kept for re-parsing the
    winning records only.
    """
    v = F.col("v")
    eid_v = V.get(v, "$.evaluation_id")
    eid = text.trim_ws(F.when(V.is_string(eid_v), F.try_variant_get(eid_v, "$", "string")))
    mid = text.trim_ws(V.get_str(v, "$.model_info.id"))
    reason = (
        F.when(text.is_blank(F.col("line")), F.lit(BLANK_LINE))
        .when(v.isNull(), F.lit(INVALID_JSON))
        .when(~V.text_is_object(F.col("line")), F.lit(NOT_OBJECT))
        .when(F.col("evaluation_id").isNull() | (F.col("evaluation_id") == ""), F.lit(MISSING_EVALUATION_ID))
        .when(F.col("model_id").isNull() | (F.col("model_id") == ""), F.lit(MISSING_MODEL_ID))
    )
    return (
        lines.withColumn("v", V.parse(F.col("line")))
        .withColumns({"evaluation_id": eid, "model_id": mid})
        .withColumns({"reject_reason": reason, "usable_results": usable_result_count(v)})
        .drop("v")
    )


def run_rejects(parsed: DataFrame) -> DataFrame:
    """One row per rejected line with the first reason that applies."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        "line_id", "file_path", "line_no", F.col("reject_reason").alias("reason")
    )


def accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def with_record(records: DataFrame) -> DataFrame:
    """Re-parse the raw line of each (already accepted) record into `v`."""
    return records.withColumn("v", V.parse(F.col("line")))


def last_per_key(records: DataFrame, key: list[str], order: Column) -> DataFrame:
    """Keep the row with the greatest `order` per key.

    The winner is found by a max aggregate, which combines map-side before the shuffle, so a key that
    holds a large share of the rows does not land whole in one task; rows are then kept by a semi-join
    on the unique line id.
    """
    winners = records.groupBy(*key).agg(F.max(order).alias("_w")).select(F.col("_w.line_id").alias("line_id"))
    return records.join(winners, "line_id", "left_semi")


def winning_records(accepted: DataFrame) -> DataFrame:
    """Last accepted record per run id, in arrival order, with the record parsed into `v`."""
    return with_record(last_per_key(accepted, ["evaluation_id"], arrival()))


def _text_or_empty(v: Column, path: str) -> Column:
    return F.coalesce(V.get_str(v, path), F.lit(""))


def detailed_results_columns(v: Column) -> dict[str, Column]:
    path = text.blank_to_null(V.get_str(v, "$.detailed_evaluation_results.file_path"))
    total = V.get(v, "$.detailed_evaluation_results.total_rows")
    return {
        "detailed_results_file_path": path,
        "detailed_results_file_key": keys.file_link_key(path),
        "detailed_results_total_rows": F.when(
            V.json_type(total).rlike(INT_TYPES), F.try_variant_get(total, "$", "int")
        ),
        "detailed_results_checksum": V.get_str(v, "$.detailed_evaluation_results.checksum"),
    }


def extract_runs(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flatten records to the run table (one row per record given), with the columns ``keep`` of the records."""
    v = F.col("v")
    cols = {
        "evaluation_id": F.col("evaluation_id"),
        "schema_version": _text_or_empty(v, "$.schema_version"),
        "retrieved_timestamp": _text_or_empty(v, "$.retrieved_timestamp"),
        "evaluation_timestamp": V.get_str(v, "$.evaluation_timestamp"),
        "source_name": V.get_str(v, "$.source_metadata.source_name"),
        "source_type": V.get_str(v, "$.source_metadata.source_type"),
        "source_organization_name": V.get_str(v, "$.source_metadata.source_organization_name"),
        "source_organization_url": V.get_str(v, "$.source_metadata.source_organization_url"),
        "evaluator_relationship": V.get_str(v, "$.source_metadata.evaluator_relationship"),
        "model_id": F.col("model_id"),
        "model_name": V.get_str(v, "$.model_info.name"),
        "model_developer": V.get_str(v, "$.model_info.developer"),
        "eval_library_name": V.get_str(v, "$.eval_library.name"),
        "eval_library_version": V.get_str(v, "$.eval_library.version"),
        "run_fingerprint": V.get_str(v, "$.dedupe_identity.run_fingerprint"),
        "content_hash": V.get_str(v, "$.dedupe_identity.content_hash"),
        "hash_algorithm": V.get_str(v, "$.dedupe_identity.hash_algorithm"),
        "canonicalization_version": V.get_str(v, "$.dedupe_identity.canonicalization_version"),
        **detailed_results_columns(v),
        "raw_json": F.col("line"),
        "ingest_line_id": F.col("line_id"),
        "ingest_batch": F.col("batch"),
        "ingested_at": F.col("landed_at"),
    }
    return records.select(*[c.alias(n) for n, c in cols.items()], *(keep or []))


def source_ref(sd: Column) -> Column:
    """Where a result's data lives: joined URLs, 'repo:split' or 'repo' of a hub dataset, else the dataset name."""
    st = V.get_str(sd, "$.source_type")
    urls = F.try_variant_get(sd, "$.url", "array<string>")
    repo = V.get_str(sd, "$.hf_repo")
    split = V.get_str(sd, "$.hf_split")
    dataset = V.get_str(sd, "$.dataset_name")
    has_repo = repo.isNotNull() & (repo != "")
    has_split = split.isNotNull() & (split != "")
    return (
        F.when((st == "url") & urls.isNotNull(), F.array_join(urls, ", ", "None"))
        .when((st == "hf_dataset") & has_repo & has_split, F.concat(repo, F.lit(":"), split))
        .when((st == "hf_dataset") & has_repo, repo)
        .otherwise(dataset)
    )


def explode_results(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of evaluation_results, with its 0-based position; `r` is the element."""
    keep = keep or []
    return records.select(
        "evaluation_id",
        *keep,
        F.posexplode(F.try_variant_get(F.col("v"), "$.evaluation_results", "array<variant>")).alias(
            "metric_index", "r"
        ),
    )


def usable_result(r: Column) -> Column:
    """A result counts when it is an object with a non-blank name and a score that parses."""
    name = text.trim_ws(V.get_str(r, "$.evaluation_name"))
    return name.isNotNull() & (name != "") & V.lenient_score(V.get(r, "$.score_details.score")).isNotNull()


def usable_results(exploded: DataFrame) -> DataFrame:
    """Keep usable results; add the trimmed name and the parsed score."""
    r = F.col("r")
    name = text.trim_ws(V.get_str(r, "$.evaluation_name"))
    score = V.lenient_score(V.get(r, "$.score_details.score"))
    return (
        exploded.withColumns({"evaluation_name": name, "score": score})
        .filter(F.col("evaluation_name").isNotNull() & (F.col("evaluation_name") != "") & F.col("score").isNotNull())
    )


def usable_result_count(v: Column) -> Column:
    """Number of usable results in a record, computed inside the row."""
    results = F.try_variant_get(v, "$.evaluation_results", "array<variant>")
    return F.coalesce(F.size(F.filter(results, usable_result)), F.lit(0))


def explode_metrics(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The metric table: one row per usable result of each record."""
    keep = keep or []
    r = F.col("r")
    mc = V.get(r, "$.metric_config")
    sd = V.get(r, "$.source_data")
    params = V.get(mc, "$.metric_parameters")
    base = usable_results(explode_results(records, keep))
    base = base.withColumn("evaluation_result_id", V.get_str(r, "$.evaluation_result_id"))
    base = keys.with_join_keys(base)
    cols = {
        "evaluation_id": F.col("evaluation_id"),
        "metric_index": F.col("metric_index").cast("int"),
        "evaluation_result_id": F.col("evaluation_result_id"),
        "evaluation_name": F.col("evaluation_name"),
        "result_join_id": F.col("result_join_id"),
        "name_join_id": F.col("name_join_id"),
        "join_key_source": F.col("join_key_source"),
        "metric_id": V.get_str(mc, "$.metric_id"),
        "metric_name": V.get_str(mc, "$.metric_name"),
        "metric_kind": V.get_str(mc, "$.metric_kind"),
        "metric_unit": V.get_str(mc, "$.metric_unit"),
        "evaluation_description": V.get_str(mc, "$.evaluation_description"),
        "score_type": V.get_str(mc, "$.score_type"),
        "lower_is_better": F.try_variant_get(mc, "$.lower_is_better", "boolean"),
        "min_score": V.get_double(mc, "$.min_score"),
        "max_score": V.get_double(mc, "$.max_score"),
        "metric_parameters_json": F.when(V.is_object(params), F.to_json(params)),
        "score": F.col("score"),
        "source_dataset_name": V.get_str(sd, "$.dataset_name"),
        "dataset_source_type": V.get_str(sd, "$.source_type"),
        "source_ref": source_ref(sd),
        "metric_config_json": F.coalesce(F.when(V.is_object(mc), F.to_json(mc)), F.lit("{}")),
        "score_details_json": F.coalesce(
            F.when(V.is_object(V.get(r, "$.score_details")), F.to_json(V.get(r, "$.score_details"))), F.lit("{}")
        ),
        "result_evaluation_timestamp": V.get_str(r, "$.evaluation_timestamp"),
    }
    return base.select(*[c.alias(n) for n, c in cols.items()], *keep)


def metric_versions(accepted: DataFrame) -> DataFrame:
    """Every state a metric has been in, from `valid_from` until before `valid_to` (NULL while it lasts).

    A run's states are the last records to land at each moment. States of a metric that follow each other without a change are
    one row; a metric that a later record lacks ends there.
    """
    run = Window.partitionBy("evaluation_id").orderBy("landed_at")
    states = last_per_key(accepted, ["evaluation_id", "landed_at"], arrival()).withColumns(
        {"state": F.row_number().over(run), "valid_from": F.col("landed_at"), "valid_to": F.lead("landed_at").over(run)})
    records = with_record(states).withColumn("source_name", V.get_str(F.col("v"), "$.source_metadata.source_name"))
    value = ["source_name", "model_id", "evaluation_name", "lower_is_better", "score"]
    metrics = explode_metrics(records, ["source_name", "model_id", "state", "valid_from", "valid_to"])
    metric = Window.partitionBy("evaluation_id", "metric_index").orderBy("state")
    same = F.struct((F.col("state") - 1).alias("state"), *value).eqNullSafe(F.lag(F.struct("state", *value)).over(metric))
    periods = metrics.withColumn("starts", (~same).cast("int")).withColumn("period", F.sum("starts").over(metric))
    return periods.groupBy("evaluation_id", "metric_index", *value, "period").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "state").alias("valid_to")).drop("period")


def metrics_with_times(records: DataFrame) -> DataFrame:
    """The metric table with its run's source, model and typed times on every row, so that readers need no join for them."""
    v = F.col("v")
    of_run = {
        "source_name": V.get_str(v, "$.source_metadata.source_name"),
        "retrieved_at": parse_timestamp(V.get_str(v, "$.retrieved_timestamp")),
        "evaluation_timestamp": parse_timestamp(V.get_str(v, "$.evaluation_timestamp")),
        "ingested_at": F.col("landed_at"),
    }
    metrics = explode_metrics(records.withColumns(of_run), ["model_id", *of_run])
    return metrics.withColumn("result_evaluation_timestamp", parse_timestamp(F.col("result_evaluation_timestamp")))


def aggregate_ingest_report(parsed: DataFrame) -> DataFrame:
    """Runs and usable results accepted, counted before replace-by-id, and lines rejected; one pass."""
    accepted = F.col("reject_reason").isNull()
    return parsed.agg(
        F.count_if(accepted).alias("runs_ingested"),
        F.coalesce(F.sum(F.when(accepted, F.col("usable_results"))), F.lit(0)).cast("bigint").alias("metrics_ingested"),
        F.count_if(~accepted).alias("lines_rejected"),
    )


def metric_counts(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Runs with the number of their metric rows (0 when none)."""
    per_run = metrics.groupBy("evaluation_id").agg(F.count("*").alias("metric_rows"))
    return runs.join(per_run, "evaluation_id", "left").withColumn(
        "metric_rows", F.coalesce(F.col("metric_rows"), F.lit(0)).cast("bigint")
    )
