"""Leaderboard conversion: landed snapshots of public boards into scores and aggregate run records.

Each board has a shape (headed CSV, percentage CSV, task rows, metric-map rows, flat JSON rows, or one
summary file per model). Every shape is first brought to rows of (file, row, header, cell) or parsed
with a fixed schema, then cleaned with the same cell rules, and finally nested into one aggregate record
per model row. Only CSV text is split in Python (the csv module, per file, on executors); everything
else is JSON parsing and column expressions.
"""

from __future__ import annotations

import csv
import io
import sys
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions import boards as B
from scorelake.functions import text
from scorelake.functions import variant as V
from scorelake.operators.frames import broadcast_if_small

CSV_SHAPES = ["wide_csv", "percent_csv"]
WIDE_SHAPES = ["wide_csv", "wide_json_rows"]
MODEL_SHAPES = ["wide_csv", "percent_csv", "wide_json_rows", "map_rows", "task_rows"]

SCHEMA_VERSION = "0.2.1"
SOURCE_TYPE = "documentation"
EVALUATOR_RELATIONSHIP = "third_party"
UNKNOWN_LIBRARY = "unknown"


def board_inputs(files: DataFrame, sources: DataFrame) -> DataFrame:
    """Landed files with their board's configuration (the small sources table is broadcast)."""
    return files.join(broadcast_if_small(sources), "source_key")


# Splitting CSV text into cells.

CELL_SCHEMA = "file_id bigint, row_idx int, col_idx int, header string, cell string, number double, failed boolean"


def _csv_cells(batches):
    csv.field_size_limit(sys.maxsize)
    for pdf in batches:
        out = []
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            try:
                rows = list(csv.reader(io.StringIO(content or "", newline="")))
            except csv.Error:
                out.append((fid, -1, -1, None, None, None, True))
                continue
            if not rows:
                continue
            header = [h.replace("\ufeff", "").strip() for h in rows[0]]
            row_idx = 0
            for r in rows[1:]:
                if not r:
                    continue
                for j, h in enumerate(header):
                    out.append((fid, row_idx, j, h, r[j] if j < len(r) else "", None, False))
                row_idx += 1
        yield pd.DataFrame(out, columns=["file_id", "row_idx", "col_idx", "header", "cell", "number", "failed"])


def csv_cells(inputs: DataFrame) -> DataFrame:
    """One row per (data row, header) of every CSV snapshot; a file that fails to split gives one failed row."""
    return inputs.filter(F.col("shape").isin(CSV_SHAPES)).select("file_id", "content").mapInPandas(
        _csv_cells, CELL_SCHEMA
    )


def _object_rows(inputs: DataFrame, shape: str, rows_schema: str, path: str | None) -> DataFrame:
    """Top-level fields of JSON row objects, in file order: (file_id, row_idx, col_idx, header, cell, number).

    ``number`` is the value of a JSON number; ``cell`` is NULL for a JSON null.
    """
    f = inputs.filter(F.col("shape") == shape)
    parsed = F.from_json(F.col("content"), rows_schema, V.STRICT_JSON)
    rows = parsed[path] if path else parsed
    exploded = f.select("file_id", V.parse(F.col("content")).isNull().alias("failed"), F.posexplode_outer(rows).alias("row_idx", "_row"))
    fields = exploded.select(
        "file_id",
        "failed",
        F.col("row_idx").cast("int").alias("row_idx"),
        F.posexplode_outer(F.map_entries(F.col("_row.row") if shape == "wide_json_rows" else F.col("_row"))).alias(
            "col_idx", "_kv"
        ),
    )
    return fields.select(
        "file_id",
        F.when(~F.col("failed"), F.col("row_idx")).otherwise(F.lit(-1)).alias("row_idx"),
        F.col("col_idx").cast("int").alias("col_idx"),
        F.col("_kv.key").alias("header"),
        B.json_text(F.col("_kv.value")).alias("cell"),
        V.number_or_null(F.col("_kv.value")).alias("number"),
        "failed",
    )


def row_cells(inputs: DataFrame) -> DataFrame:
    """Cells of every row-shaped snapshot (CSV, flat JSON rows, metric-map rows and task rows)."""
    parts = [
        csv_cells(inputs),
        _object_rows(inputs, "wide_json_rows", "struct<rows: array<struct<row: map<string,variant>>>>", "rows"),
        _object_rows(inputs, "map_rows", "array<map<string,variant>>", None),
        _object_rows(inputs, "task_rows", "struct<rows: array<map<string,variant>>>", "rows"),
    ]
    return reduce(DataFrame.unionByName, parts)


def board_cells(inputs: DataFrame) -> DataFrame:
    """Cells of CSV and flat-JSON snapshots: one row per (file, data row, header)."""
    cells = row_cells(inputs.filter(F.col("shape").isin(*CSV_SHAPES, "wide_json_rows")))
    return cells.filter(~F.col("failed") & F.col("header").isNotNull()).select(
        "file_id", "row_idx", "header", F.coalesce("cell", F.lit("null")).alias("cell")
    )


def failed_files(inputs: DataFrame, cells: DataFrame) -> DataFrame:
    """Files that could not be parsed by their shape; of summary files, only selected ones are read and can fail."""
    read = inputs.join(summary_file_selection(inputs).select("file_id"), "file_id", "left_semi")
    summaries = read.select("file_id", V.parse(F.col("content")).isNull().alias("failed"))
    return cells.select("file_id", "failed").unionByName(summaries).filter("failed").select("file_id").distinct()


def board_models(inputs: DataFrame, cells: DataFrame) -> DataFrame:
    """Clean model id, developer and name of every data row: the first non-blank candidate column wins."""
    cands = inputs.select("file_id", F.posexplode("model_columns").alias("cand_pos", "cand"))
    rows = cells.filter(~F.col("failed") & (F.col("row_idx") >= 0)).select("file_id", "row_idx").distinct()
    hits = (
        cells.join(cands, (cells["file_id"] == cands["file_id"]) & (cells["header"] == cands["cand"]))
        .filter(~text.is_blank(F.col("cell")))
        .groupBy(cells["file_id"], "row_idx")
        .agg(F.min(F.struct("cand_pos", "cell")).alias("_first"))
        .select("file_id", "row_idx", F.col("_first.cell").alias("raw"))
    )
    out = rows.join(hits, ["file_id", "row_idx"], "left").withColumn("clean", B.clean_model(F.col("raw")))
    return out.select("file_id", "row_idx", "raw", "clean", *[c.alias(n) for n, c in B.model_parts(F.col("clean")).items()])


def wide_board_scores(inputs: DataFrame, cells: DataFrame, models: DataFrame) -> DataFrame:
    """One score per model row and metric column of wide CSV and flat-JSON boards."""
    cfg = inputs.filter(F.col("shape").isin(WIDE_SHAPES)).select("file_id", "shape", "metric_columns", "row_limit")
    c = cells.filter(~F.col("failed")).join(cfg, "file_id").join(models, ["file_id", "row_idx"])
    keep = (
        (F.col("row_limit").isNull() | (F.col("row_idx") < F.col("row_limit")))
        & (F.col("metric_columns").isNull() | F.array_contains(F.col("metric_columns"), F.col("header")))
        & ~B.skip_header(F.col("header"))
    )
    placeholder = (F.col("shape") == "wide_csv") & (
        F.col("raw").isNull() | F.lower(F.col("clean")).isin(B.PLACEHOLDER_MODELS)
    )
    score = F.coalesce("number", B.parse_board_number(F.col("cell")))
    return (
        c.filter(keep & ~placeholder)
        .withColumn("score", F.bround(score, 6))
        .filter(F.col("score").isNotNull())
        .select(
            "file_id",
            "row_idx",
            F.col("col_idx").alias("position"),
            "model_id",
            B.evaluation_name(F.col("header")).alias("evaluation_name"),
            "score",
            B.lower_is_better(F.col("header")).alias("lower_is_better"),
        )
    )


def percent_board_scores(inputs: DataFrame, cells: DataFrame, models: DataFrame) -> DataFrame:
    """Six-column percentage boards: values in (1, 100] are divided by 100; bounds 0 and 1."""
    cfg = inputs.filter(F.col("shape") == "percent_csv").select("file_id", "metric_columns")
    c = cells.filter(~F.col("failed")).join(cfg, "file_id").join(models, ["file_id", "row_idx"])
    model_type = cells.filter(F.col("header") == "Model Type").select(
        "file_id", "row_idx", text.trim_ws(F.col("cell")).alias("model_type")
    )
    v = B.parse_board_number(F.col("cell"))
    scaled = F.when((v > 1) & (v <= 100), v / 100).otherwise(v)
    keep = F.col("raw").isNotNull() & (F.lower(F.col("clean")) != "random") & F.array_contains(
        F.col("metric_columns"), F.col("header")
    )
    return (
        c.filter(keep)
        .withColumn("score", F.bround(scaled, 6))
        .filter(F.col("score").isNotNull())
        .join(model_type, ["file_id", "row_idx"], "left")
        .select(
            "file_id",
            "row_idx",
            F.col("col_idx").alias("position"),
            "model_id",
            "model_type",
            F.col("header").alias("evaluation_name"),
            "score",
        )
    )


TASK_SCHEMA = (
    "struct<rows: array<struct<modelVersionSlug: string, modelVersionName: string, taskResults: array<struct<"
    "benchmarkTaskName: string, result: struct<numericResult: struct<value: string, confidenceInterval: string>, "
    "numericResultNullable: struct<value: string, confidenceInterval: string>>>>>>>"
)


def task_board_scores(inputs: DataFrame) -> DataFrame:
    """Task-row boards: one score per task result; a positive confidence interval c gives (-c, +c)."""
    f = inputs.filter(F.col("shape") == "task_rows").select("file_id", F.from_json("content", TASK_SCHEMA, V.STRICT_JSON).alias("j"))
    rows = f.select("file_id", F.posexplode(F.col("j.rows")).alias("row_idx", "r")).filter(
        ~text.is_blank(F.col("r.modelVersionSlug"))
    )
    name = F.col("r.modelVersionName")
    model = B.clean_model(F.when(~text.is_blank(name), name).otherwise(F.col("r.modelVersionSlug")))
    tasks = rows.select(
        "file_id",
        F.col("row_idx").cast("int").alias("row_idx"),
        B.model_parts(model)["model_id"].alias("model_id"),
        F.posexplode(F.col("r.taskResults")).alias("position", "t"),
    )
    primary = V.text_number(F.col("t.result.numericResult.value"))
    fallback = V.text_number(F.col("t.result.numericResultNullable.value"))
    ci = F.when(primary.isNotNull(), V.text_number(F.col("t.result.numericResult.confidenceInterval"))).otherwise(
        V.text_number(F.col("t.result.numericResultNullable.confidenceInterval"))
    )
    out = tasks.withColumns({"score": F.coalesce(primary, fallback), "_ci": ci}).filter(
        F.col("score").isNotNull() & F.col("t.benchmarkTaskName").isNotNull()
    )
    has_ci = F.col("_ci") > 0
    return out.select(
        "file_id",
        "row_idx",
        F.col("position").cast("int").alias("position"),
        "model_id",
        text.collapse_ws(F.col("t.benchmarkTaskName")).alias("evaluation_name"),
        F.bround("score", 6).alias("score"),
        F.when(has_ci, F.bround(-F.col("_ci"), 6)).alias("ci_lower"),
        F.when(has_ci, F.bround(F.col("_ci"), 6)).alias("ci_upper"),
        F.when(has_ci, F.lit("reported")).alias("ci_method"),
    )


MAP_SCHEMA = (
    "array<struct<model: string, name: string, status: string, main_language: string, model_type: string, "
    "result_metrics: map<string,variant>, result_metrics_average: variant, result_metrics_npm: variant>>"
)


def map_board_scores(inputs: DataFrame, models: DataFrame) -> DataFrame:
    """Metric-map boards: the map's entries in file order, then the average and normalized columns."""
    f = inputs.filter(F.col("shape") == "map_rows").select("file_id", F.from_json("content", MAP_SCHEMA, V.STRICT_JSON).alias("j"))
    rows = f.select("file_id", F.posexplode("j").alias("row_idx", "o"))
    entries = F.concat(
        F.coalesce(F.map_entries("o.result_metrics"), F.array().cast("array<struct<key:string,value:variant>>")),
        F.array(
            F.struct(F.lit("result_metrics_average").alias("key"), F.col("o.result_metrics_average").alias("value")),
            F.struct(F.lit("result_metrics_npm").alias("key"), F.col("o.result_metrics_npm").alias("value")),
        ),
    )
    scored = F.transform(entries, lambda e: F.struct(e["key"].alias("key"), B.json_number(e["value"]).alias("score")))
    emitted = F.filter(scored, lambda e: e["score"].isNotNull())
    out = rows.select(
        "file_id",
        F.col("row_idx").cast("int").alias("row_idx"),
        "o",
        F.posexplode(emitted).alias("position", "e"),
    ).join(models.select("file_id", "row_idx", "model_id"), ["file_id", "row_idx"], "left")
    return out.select(
        "file_id",
        "row_idx",
        F.col("position").cast("int").alias("position"),
        "model_id",
        F.col("e.key").alias("evaluation_name"),
        F.bround("e.score", 6).alias("score"),
        F.col("o.status").alias("status"),
        F.col("o.main_language").alias("main_language"),
        F.col("o.model_type").alias("model_type"),
    )


SUMMARY_PREFIX = "community_results/"


def summary_file_selection(inputs: DataFrame) -> DataFrame:
    """Per summary-file board: JSON summaries of 1-4000 bytes, not generation or metric dumps, the first ``row_limit`` by path (null: all)."""
    low = F.lower(F.col("path"))
    keep = (
        (F.col("shape") == "summary_files")
        & F.col("path").startswith(SUMMARY_PREFIX)
        & F.col("path").endswith(".json")
        & F.col("size").between(1, 4000)
        & ~low.contains("/generations_")
        & ~low.contains("/metrics_")
    )
    w = Window.partitionBy("source_key").orderBy("path", "file_id")
    ranked = inputs.filter(keep).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("row_limit").isNull() | (F.col("rank") <= F.col("row_limit"))).select("file_id", "path", "size", F.col("rank").cast("int").alias("rank"))


SUMMARY_SCHEMA = "struct<meta: struct<model: string>, results: array<struct<task: string, `pass@1`: string>>>"


def summary_board_scores(inputs: DataFrame, selected: DataFrame) -> DataFrame:
    """Selected per-model summary files: one pass@1 score per task, no rescaling."""
    f = inputs.join(selected.select("file_id"), "file_id").select(
        "file_id", F.from_json("content", SUMMARY_SCHEMA, V.STRICT_JSON).alias("j")
    )
    model = B.model_parts(B.clean_model(F.col("j.meta.model")))["model_id"]
    out = f.select("file_id", model.alias("model_id"), F.posexplode("j.results").alias("position", "r"))
    score = V.text_number(F.col("r.`pass@1`"))
    return out.filter(score.isNotNull()).select(
        "file_id",
        F.col("position").cast("int").alias("position"),
        "model_id",
        text.collapse_ws(F.col("r.task")).alias("evaluation_name"),
        F.bround(score, 6).alias("score"),
    )


def all_scores(inputs: DataFrame, cells: DataFrame, models: DataFrame) -> DataFrame:
    """Scores of every shape in one long form, with the board's direction, bounds and interval."""
    selected = summary_file_selection(inputs)

    def norm(df: DataFrame, **consts) -> DataFrame:
        cols = {
            "row_idx": F.lit(0).cast("int"),
            "lower_is_better": F.lit(False),
            "ci_lower": F.lit(None).cast("double"),
            "ci_upper": F.lit(None).cast("double"),
            "ci_method": F.lit(None).cast("string"),
            "model_type": F.lit(None).cast("string"),
            "bounds_fixed": F.lit(False),
        }
        cols.update(consts)
        for k, v in cols.items():
            if k not in df.columns:
                df = df.withColumn(k, v)
        return df.select(
            "file_id", "row_idx", "position", "model_id", "evaluation_name", "score", "lower_is_better",
            "ci_lower", "ci_upper", "ci_method", "model_type", "bounds_fixed",
        )

    parts = [
        norm(wide_board_scores(inputs, cells, models)),
        norm(percent_board_scores(inputs, cells, models), bounds_fixed=F.lit(True)),
        norm(task_board_scores(inputs)),
        norm(map_board_scores(inputs, models)),
        norm(summary_board_scores(inputs, selected), bounds_fixed=F.lit(True)),
    ]
    return reduce(DataFrame.unionByName, parts)


def source_status(inputs: DataFrame, sources: DataFrame, cells: DataFrame) -> DataFrame:
    """'ok' or 'failed' per board: a board fails when any of its snapshots cannot be parsed."""
    bad = failed_files(inputs, cells).join(inputs.select("file_id", "source_key"), "file_id").select("source_key").distinct()
    return sources.join(bad.withColumn("_bad", F.lit(True)), "source_key", "left").select(
        "source_key", "source_order", F.when(F.col("_bad"), F.lit("failed")).otherwise(F.lit("ok")).alias("status")
    )


def assemble_records(inputs: DataFrame, scores: DataFrame, status: DataFrame) -> DataFrame:
    """Nest scores into one aggregate record per (file, model row) of boards that converted."""
    ok = status.filter(F.col("status") == "ok").select("source_key")
    meta = inputs.join(ok, "source_key").select(
        "file_id", "source_key", "source_order", "path", "landed_at", "shape"
    )
    s = scores.join(meta, "file_id")
    lo = F.when(F.col("bounds_fixed"), F.lit(0.0)).otherwise(F.least(F.lit(0.0), F.col("score")))
    hi = F.when(F.col("bounds_fixed"), F.lit(1.0)).otherwise(F.greatest(F.lit(1.0), F.col("score")))
    uncertainty = F.when(
        F.col("ci_method").isNotNull(),
        F.struct(
            F.struct(
                F.col("ci_lower").alias("lower"), F.col("ci_upper").alias("upper"), F.col("ci_method").alias("method")
            ).alias("confidence_interval")
        ),
    )
    result = F.struct(
        F.col("position"),
        F.col("evaluation_name"),
        F.struct(
            F.col("source_key").alias("dataset_name"),
            F.lit("url").alias("source_type"),
            F.array(F.col("path")).alias("url"),
        ).alias("source_data"),
        F.struct(
            F.concat_ws(" - ", F.col("source_key"), F.col("evaluation_name")).alias("evaluation_description"),
            F.col("lower_is_better"),
            F.lit("continuous").alias("score_type"),
            F.bround(lo, 6).alias("min_score"),
            F.bround(hi, 6).alias("max_score"),
        ).alias("metric_config"),
        F.struct(F.bround("score", 6).alias("score"), uncertainty.alias("uncertainty")).alias("score_details"),
    )
    g = s.groupBy("file_id", "row_idx", "source_key", "source_order", "path", "landed_at", "model_id").agg(
        F.array_sort(F.collect_list(result)).alias("_results"),
        F.max("model_type").alias("model_type"),
    )
    eid = F.concat_ws(
        "/",
        F.col("source_key"),
        B.id_slug(F.col("model_id")),
        F.concat(F.unix_timestamp(F.col("landed_at")).cast("string"), F.lit("-"), F.col("row_idx").cast("string")),
    )
    parts = B.model_parts(F.col("model_id"))
    record = F.struct(
        F.lit(SCHEMA_VERSION).alias("schema_version"),
        F.col("evaluation_id"),
        F.unix_timestamp("landed_at").cast("string").alias("retrieved_timestamp"),
        F.struct(
            F.col("source_key").alias("source_name"),
            F.lit(SOURCE_TYPE).alias("source_type"),
            F.lit(EVALUATOR_RELATIONSHIP).alias("evaluator_relationship"),
        ).alias("source_metadata"),
        F.struct(F.lit(UNKNOWN_LIBRARY).alias("name"), F.lit(UNKNOWN_LIBRARY).alias("version")).alias("eval_library"),
        F.struct(
            F.when(parts["developer"] == "unknown", parts["model_name"]).otherwise(F.col("model_id")).alias("name"),
            F.col("model_id").alias("id"),
            parts["developer"].alias("developer"),
            F.lit("unknown").alias("inference_platform"),
            F.when(F.col("model_type").isNotNull(), F.create_map(F.lit("model_type"), F.col("model_type"))).alias(
                "additional_details"
            ),
        ).alias("model_info"),
        F.transform("_results", lambda r: r.dropFields("position")).alias("evaluation_results"),
    )
    return g.withColumn("evaluation_id", eid).select(
        "evaluation_id",
        "source_key",
        "source_order",
        "file_id",
        "row_idx",
        "path",
        "landed_at",
        "model_id",
        F.size("_results").alias("result_count"),
        F.to_json(record).alias("line"),
    )


def board_changes(inputs: DataFrame, scores: DataFrame, status: DataFrame) -> DataFrame:
    """What each snapshot changed against the one before it: models that entered or left, and revised scores.

    Several scores of one model and name in a snapshot count as their mean. Each score meets, as the old one, the
    scores of the next snapshot, so a board's history is never gathered. Boards of one file per model have no snapshots.
    """
    w = Window.partitionBy("source_key").orderBy("landed_at", "file_id")
    files = inputs.filter(F.col("shape") != "summary_files").join(status.filter("status = 'ok'").select("source_key"), "source_key", "left_semi")
    files = files.select("source_key", "file_id", "landed_at", F.lead("file_id").over(w).alias("next_file"))
    key = ["file_id", "model_id", "evaluation_name"]
    new = scores.groupBy(*key).agg(F.avg(F.bround("score", 6)).alias("new_score"))
    old = new.join(files.filter(F.col("next_file").isNotNull()), "file_id").select(F.col("next_file").alias("file_id"), *key[1:], F.col("new_score").alias("old_score"))
    both = new.unionByName(old, allowMissingColumns=True).groupBy(*key).agg(F.max("old_score").alias("old_score"), F.max("new_score").alias("new_score"))
    change = F.when(F.col("old_score").isNull(), "entered").when(F.col("new_score").isNull(), "left").when(F.abs(F.col("new_score") - F.col("old_score")) > 1e-9, "changed")
    found = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return found.join(files, "file_id").select("source_key", "file_id", "landed_at", *key[1:], "change", "old_score", "new_score")


def record_fields(records: DataFrame) -> DataFrame:
    """Each record with its JSON line and what a reader finds in it: model, names, scores and directions in their order."""
    v = F.col("v")
    results = F.try_variant_get(v, "$.evaluation_results", "array<variant>")
    each = lambda read, path: F.transform(results, lambda r: read(r, path))
    return records.withColumn("v", V.parse(F.col("line"))).select(
        "evaluation_id", "file_id", "line", V.get_str(v, "$.model_info.id").alias("model_id"), V.get_str(v, "$.model_info.name").alias("model_name"),
        each(V.get_str, "$.evaluation_name").alias("evaluation_names"), each(V.get_double, "$.score_details.score").alias("scores"),
        each(lambda r, path: F.try_variant_get(r, path, "boolean"), "$.metric_config.lower_is_better").alias("lower_is_better"),
    )


def board_sample(records: DataFrame, sources: DataFrame, target_rows: int = 200, min_per_source: int = 10, seed: int = 42) -> DataFrame:
    """Exactly min(target, total) records: one per source first, then per-source minimums in source order,
    then a uniform seeded draw from the rest. Choice inside a source follows a seeded hash.

    Per-source quotas are computed on the per-source counts (one row per board), so no step gathers records
    in one task; the final draw is a top-k by hash.
    """
    keyed = records.withColumns(
        {
            "_h1": F.xxhash64(F.lit(seed), F.col("evaluation_id")),
            "_h2": F.xxhash64(F.lit(seed + 1), F.col("evaluation_id")),
        }
    )
    ranked = keyed.withColumn("_k", F.row_number().over(Window.partitionBy("source_key").orderBy("_h1", "evaluation_id")))
    counts = records.groupBy("source_key").count()
    per = sources.select("source_key", "source_order").join(counts, "source_key").collect()
    per = sorted(per, key=lambda r: (r["source_order"], r["source_key"]))
    total = sum(r["count"] for r in per)
    room = min(target_rows, total)
    take = {r["source_key"]: 0 for r in per}
    if per and room >= len(per):
        for r in per:
            take[r["source_key"]] = 1
        room -= len(per)
    for r in per:
        want = max(0, min(min_per_source, r["count"]) - take[r["source_key"]])
        add = min(want, room)
        take[r["source_key"]] += add
        room -= add
    quota = F.create_map(*[x for k, v in take.items() for x in (F.lit(k), F.lit(v))]) if take else F.create_map()
    first = ranked.filter(F.col("_k") <= F.coalesce(quota[F.col("source_key")], F.lit(0)))
    rest = ranked.filter(F.col("_k") > F.coalesce(quota[F.col("source_key")], F.lit(0)))
    extra = rest.orderBy("_h2", "evaluation_id").limit(room) if room > 0 else rest.limit(0)
    return first.unionByName(extra).select("evaluation_id", "source_key")


def conversion_report(status: DataFrame, records: DataFrame) -> DataFrame:
    """Status and number of converted records of every board."""
    converted = records.groupBy("source_key").agg(F.count("*").alias("rows_converted"))
    return status.join(converted, "source_key", "left").withColumn("rows_converted", F.coalesce("rows_converted", F.lit(0).cast("bigint")))


def board_sample_report(sources: DataFrame, status: DataFrame, records: DataFrame, sample: DataFrame) -> DataFrame:
    """Status, records converted and records sampled per board, plus a total row."""
    samp = sample.groupBy("source_key").agg(F.count("*").alias("rows_sampled"))
    per = conversion_report(status, records).join(samp, "source_key", "left").select(
        "source_key",
        "status",
        "rows_converted",
        F.coalesce("rows_sampled", F.lit(0)).cast("bigint").alias("rows_sampled"),
        F.col("source_order").alias("_o"),
    )
    total = per.agg(
        F.lit("total").alias("source_key"),
        F.lit(None).cast("string").alias("status"),
        F.sum("rows_converted").cast("bigint").alias("rows_converted"),
        F.sum("rows_sampled").cast("bigint").alias("rows_sampled"),
        F.lit(1 << 30).alias("_o"),
    )
    return per.unionByName(total).orderBy("_o").drop("_o")
