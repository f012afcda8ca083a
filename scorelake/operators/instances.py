"""Instance ingest: landed sample lines to the instance table.

Each sample line holds one scored sample. A sample file is linked to the run that names it (by base
name); the sample's run id is then validated, repaired or filled from that link. Among rows with the
same key the last to arrive wins, and a repaired row also removes an earlier copy stored under its
original (wrong) run id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.functions import keys, text
from scorelake.functions import variant as V
from scorelake.operators.runs import BLANK_LINE, INVALID_JSON, NOT_OBJECT, arrival

# File lookup results.
MATCHED = "matched_detailed_results"
AMBIGUOUS = "ambiguous_detailed_results"
NO_MATCH = "no_matching_detailed_results"

# Validation statuses of a stored sample.
VALIDATED = "validated_from_detailed_results"
REPAIRED = "repaired_from_detailed_results"
FILLED = "filled_from_detailed_results"
AMBIGUOUS_LINK = "payload_only_ambiguous_file_link"
UNVALIDATED = "payload_only_unvalidated"
LEGACY = "legacy_unvalidated"

FIXED_STATUSES = [REPAIRED, FILLED]
TRUSTED_STATUSES = [VALIDATED, REPAIRED, FILLED]
UNTRUSTED_STATUSES = [AMBIGUOUS_LINK, UNVALIDATED, LEGACY]

MISSING_REQUIRED = "missing_required_field"

KEY = ["evaluation_id", "sample_id", "result_join_id"]


def parse_sample_lines(lines: DataFrame) -> DataFrame:
    """Typed fields of every sample line, parsed once; `line_reject` is set for blank, invalid or non-object lines.

    Rows of rejected lines keep NULL fields. `instance_records` keeps the object lines only.
    """
    v = F.col("v")
    reason = (
        F.when(text.is_blank(F.col("line")), F.lit(BLANK_LINE))
        .when(v.isNull(), F.lit(INVALID_JSON))
        .when(~V.text_is_object(F.col("line")), F.lit(NOT_OBJECT))
    )
    return lines.withColumn("v", V.parse(F.col("line"))).select(
        "line_id",
        "file_path",
        "line_no",
        "batch",
        "landed_at",
        reason.alias("line_reject"),
        text.blank_to_null(V.get_str(v, "$.evaluation_id")).alias("original_evaluation_id"),
        _id_text(v, "$.sample_id").alias("sample_id"),
        _id_text(v, "$.evaluation_name").alias("evaluation_name"),
        _id_text(v, "$.model_id").alias("model_id"),
        V.get_str(v, "$.evaluation_result_id").alias("evaluation_result_id"),
        V.number_or_null(V.get(v, "$.evaluation.score")).alias("score"),
        V.boolean_or_null(V.get(v, "$.evaluation.is_correct")).alias("is_correct"),
        V.long_or_null(V.get(v, "$.token_usage.input_tokens")).alias("input_tokens"),
        V.long_or_null(V.get(v, "$.token_usage.output_tokens")).alias("output_tokens"),
        V.long_or_null(V.get(v, "$.token_usage.total_tokens")).alias("total_tokens"),
        V.number_or_null(V.get(v, "$.performance.latency_ms")).alias("latency_ms"),
        V.number_or_null(V.get(v, "$.performance.time_to_first_token_ms")).alias("time_to_first_token_ms"),
        V.string_or_null(V.get(v, "$.interaction_type")).alias("interaction_type"),
        F.col("line").alias("raw_json"),
    )


def _id_text(v, path: str):
    return text.trim_ws(V.get_str(v, path))


def instance_records(parsed: DataFrame) -> DataFrame:
    """Typed fields of every sample line that is a JSON object, before linking."""
    return parsed.filter(F.col("line_reject").isNull()).drop("line_reject")


def sample_file_links(sample_files: DataFrame, runs: DataFrame) -> DataFrame:
    """For each distinct sample file: its key, how many runs claim it, and the run id when exactly one does.

    Claims are counted per key first, so a file claimed by many runs never fans out the samples.
    """
    claims = (
        runs.filter(F.col("detailed_results_file_key").isNotNull())
        .groupBy(F.col("detailed_results_file_key").alias("file_key"))
        .agg(F.count("*").alias("claiming_runs"), F.min("evaluation_id").alias("_only_run"))
    )
    files = sample_files.select("file_path").distinct().withColumn("file_key", keys.file_link_key(F.col("file_path")))
    n = F.coalesce(F.col("claiming_runs"), F.lit(0)).cast("bigint")
    return files.join(claims, "file_key", "left").select(
        "file_path",
        "file_key",
        n.alias("claiming_runs"),
        F.when(n == 1, F.lit(MATCHED)).when(n > 1, F.lit(AMBIGUOUS)).otherwise(F.lit(NO_MATCH)).alias(
            "file_link_lookup_status"
        ),
        F.when(n == 1, F.col("_only_run")).alias("expected_evaluation_id"),
    )


def link_instances(records: DataFrame, links: DataFrame) -> DataFrame:
    """Validate, repair or fill each row's run id from its file link; adds keys and `required_ok`."""
    status = F.col("file_link_lookup_status")
    own = F.col("original_evaluation_id")
    expected = F.col("expected_evaluation_id")
    validation = (
        F.when((status == MATCHED) & own.isNull(), F.lit(FILLED))
        .when((status == MATCHED) & (own == expected), F.lit(VALIDATED))
        .when(status == MATCHED, F.lit(REPAIRED))
        .when(status == AMBIGUOUS, F.lit(AMBIGUOUS_LINK))
        .otherwise(F.lit(UNVALIDATED))
    )
    linked = records.join(
        links.select("file_path", "file_link_lookup_status", "expected_evaluation_id"), "file_path", "left"
    ).withColumns(
        {
            "evaluation_id_validation_status": validation,
            "evaluation_id": F.when(status == MATCHED, expected).otherwise(own),
        }
    )
    linked = keys.with_join_keys(linked)
    required = [F.col(c) for c in ["evaluation_id", "sample_id", "evaluation_name", "model_id"]]
    ok = F.lit(True)
    for c in required:
        ok = ok & ~text.is_blank(c)
    return linked.withColumn("required_ok", ok).withColumn("ingest_source_path", F.col("file_path"))


def kept_rows(linked: DataFrame) -> DataFrame:
    return linked.filter(F.col("required_ok")).drop("required_ok")


def removal_markers(rows: DataFrame) -> DataFrame:
    """Per target (original run id, sample id, result key, name key): the latest repaired row naming it."""
    return (
        rows.filter(
            (F.col("evaluation_id_validation_status") == REPAIRED)
            & F.col("original_evaluation_id").isNotNull()
            & (F.col("original_evaluation_id") != F.col("evaluation_id"))
        )
        .groupBy(
            F.col("original_evaluation_id").alias("_d_eid"),
            F.col("sample_id").alias("_d_sid"),
            F.col("result_join_id").alias("_d_rjid"),
            F.col("name_join_id").alias("_d_name"),
        )
        .agg(F.max(arrival()).alias("_d_at"))
    )


def apply_removals(stored: DataFrame, markers: DataFrame) -> DataFrame:
    """Drop stored rows that a later repaired row names as its copy under the wrong run id.

    The markers are gathered per KEY, by which the stored rows already lie together.
    """
    named = markers.groupBy("_d_eid", "_d_sid", "_d_rjid").agg(F.collect_list(F.struct("_d_name", "_d_at")).alias("_later"))
    same_key = (F.col("evaluation_id") == F.col("_d_eid")) & (F.col("sample_id") == F.col("_d_sid")) & (F.col("result_join_id") == F.col("_d_rjid"))
    removed = F.exists("_later", lambda m: (m["_d_name"] == F.col("name_join_id")) & (m["_d_at"] > arrival()))
    return stored.join(named, same_key, "left").where(~F.coalesce(removed, F.lit(False))).select(*stored.columns)


def last_wins_with_removals(rows: DataFrame) -> DataFrame:
    """Apply rows in arrival order to a table keyed by KEY.

    The last row per key wins. A repaired row also removes a row stored under its original run id with
    the same sample id, result key and name key, when that stored row arrived before it. Both steps are
    aggregates that combine map-side, so a heavily repeated key never gathers in one task.
    """
    win = rows.groupBy(*KEY).agg(F.max(arrival()).alias("_w"))
    stored = rows.join(win.select(F.col("_w.line_id").alias("line_id")), "line_id", "left_semi")
    return apply_removals(stored, removal_markers(rows))


INSTANCE_COLUMNS = [
    "evaluation_id",
    "sample_id",
    "result_join_id",
    "original_evaluation_id",
    "evaluation_id_validation_status",
    "evaluation_name",
    "name_join_id",
    "evaluation_result_id",
    "join_key_source",
    "model_id",
    "score",
    "is_correct",
    "ingest_source_path",
    "input_tokens",
    "output_tokens",
    "total_tokens",
    "latency_ms",
    "time_to_first_token_ms",
    "interaction_type",
    "raw_json",
    "line_id",
    "batch",
    "landed_at",
    "file_path",
    "line_no",
]


def with_texts(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Rows of the instance table with the text of their lines, given as (line_id, raw_json).

    The texts make up most of a sample. They are moved once, by line id, and so evenly, however large a file is.
    """
    return rows.join(texts.select("line_id", "raw_json"), "line_id").select(*INSTANCE_COLUMNS)


def instance_rows(linked: DataFrame) -> DataFrame:
    """The instance table without texts: kept rows after last-wins and removal of copies under a wrong id."""
    rows = kept_rows(linked).select(*[c for c in INSTANCE_COLUMNS if c != "raw_json"])
    order = ["landed_at", "file_path", "line_no", "line_id"]
    newest = F.max(F.struct(*order, *[c for c in rows.columns if c not in KEY + order])).alias("_row")
    return apply_removals(rows.groupBy(*KEY).agg(newest).select(*KEY, "_row.*"), removal_markers(rows))


def instance_table(linked: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """The whole instance table; without ``texts``, the linked rows hold the texts themselves."""
    return with_texts(instance_rows(linked), linked if texts is None else texts)


def instance_ingest_report(linked: DataFrame, links: DataFrame) -> DataFrame:
    """Per sample file counters over rows passing required-field checks, before de-duplication."""
    st = F.col("evaluation_id_validation_status")
    ok = F.col("required_ok")
    counts = linked.groupBy("file_path").agg(
        F.count_if(ok).alias("instance_rows_ingested"),
        F.count_if(ok & (st == VALIDATED)).alias("instance_rows_validated"),
        F.count_if(ok & (st == REPAIRED)).alias("instance_rows_repaired"),
        F.count_if(ok & (st == FILLED)).alias("instance_rows_filled_from_file_link"),
        F.count_if(ok & st.isin(AMBIGUOUS_LINK, UNVALIDATED)).alias("instance_rows_unvalidated"),
    )
    cnt = [
        "instance_rows_ingested",
        "instance_rows_validated",
        "instance_rows_repaired",
        "instance_rows_filled_from_file_link",
        "instance_rows_unvalidated",
    ]
    return links.join(counts, "file_path", "left").select(
        "file_path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cnt],
        "file_link_lookup_status",
        "expected_evaluation_id",
    )
