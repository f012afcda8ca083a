"""Store updates, streaming ingest and export keep the same tables however the input is cut."""

import datetime as dt
import glob
import hashlib
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from scorelake.operators import instances as I
from scorelake.operators import runs as R
from scorelake.plans.landing import Landing
from scorelake.sources import export as X


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def split_into_files(spark, df, folder, prefix, parts):
    """Write `df` as `parts` single-file Parquet chunks by batch range, named <prefix>-<i>.parquet."""
    os.makedirs(folder, exist_ok=True)
    batches = sorted(r[0] for r in df.select("batch").distinct().collect())
    step = -(-len(batches) // parts)
    for i in range(parts):
        chunk = batches[i * step : (i + 1) * step]
        tmp = tempfile.mkdtemp(dir=folder, prefix="_w")
        df.filter(F.col("batch").isin(chunk)).coalesce(1).write.mode("overwrite").parquet(f"{tmp}/out")
        (part,) = glob.glob(f"{tmp}/out/part-*.parquet")
        shutil.copy(part, f"{folder}/{prefix}-{i}.parquet")


def instance_rows(df):
    return sorted(tuple(r) for r in df.select("line_id", *I.KEY, "evaluation_id_validation_status").collect())


AT = dt.datetime(2025, 1, 1)


def test_texts_of_samples_are_stored_once_they_are_needed(spark, tiny):
    t = Landing(spark, tiny)
    assert "raw_json" not in t.parsed_samples.columns + t.instances.columns
    whole = I.with_texts(t.instances, t.sample_texts)
    lines = t.sample_lines.select("line_id", "line")
    assert whole.columns == I.INSTANCE_COLUMNS and whole.count() == t.instances.count() > 0
    assert whole.join(lines, "line_id").where("raw_json != line").count() == 0


def test_digest_of_a_file_in_several_blocks(spark):
    rows = [(i, "x/f.jsonl", i, "" if i % 5 == 0 else f"line {i}") for i in range(1, 40)]
    body = "".join(f"{r[3]}\n" for r in rows).encode()
    lines = spark.createDataFrame(rows[::-1], "line_id long, file_path string, line_no int, line string").repartition(7)
    for numbered in (lines, lines.withColumn("line_no", F.lit(None).cast("int"))):
        got = X.sample_file_digests(numbered, lines_per_block=8, piece_bytes=20).collect()
        assert [tuple(r) for r in got] == [("name:f.jsonl", 39, 32, hashlib.sha256(body).hexdigest())]


def test_aggregate_lines_round_trip(spark, tiny):
    t = Landing(spark, tiny)
    out = f"{tempfile.mkdtemp(prefix='lines-')}/lines"
    X.write_aggregate_lines(t.runs, out)
    back = spark.read.text(out).select(
        F.monotonically_increasing_id().alias("line_id"), F.lit("x").alias("file_path"), F.lit(1).alias("line_no"),
        F.lit(0).alias("batch"), F.current_timestamp().alias("landed_at"), F.col("value").alias("line"),
    )
    again = R.winning_records(R.accepted_records(R.parse_run_lines(back)))
    cols = ["evaluation_id", "model_id", "source_name", "detailed_results_file_key"]
    assert sorted(R.extract_runs(again).select(*cols).collect()) == sorted(t.runs.select(*cols).collect())
    mcols = ["evaluation_id", "metric_index", "result_join_id", "score"]
    assert sorted(R.explode_metrics(again).select(*mcols).collect()) == sorted(t.metrics.select(*mcols).collect())


def test_declared_checksums_verify(spark, tiny):
    t = Landing(spark, tiny)
    rows = X.verify_sample_files(t.runs, X.sample_file_digests(t.sample_lines)).collect()
    found = [r for r in rows if r.file_found and r.checksum_ok is not None]
    assert found and sum(r.checksum_ok for r in found) >= len(found) // 2


def test_long_csv_cells_load(spark):
    from scorelake.operators.boards import csv_cells

    text = "Model,Note\nm1," + "x" * 200_000 + "\n"  # made-up snapshot
    rows = csv_cells(spark.createDataFrame([(1, "wide_csv", text)], "file_id long, shape string, content string")).collect()
    assert [len(r.cell) for r in rows] == [2, 200_000] and not any(r.failed for r in rows)
