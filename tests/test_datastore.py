"""A datastore tree reads back as landed lines, and an export reads back to the same tables."""

import hashlib
import json
import os

from pyspark.sql import functions as F

from scorelake.plans import jobs
from scorelake.plans.landing import Landing
from scorelake.sources import export as X


def write_tree(root):
    """A hand-built tree: an indented run file, a run file cut short, a sample file with a blank line, an empty
    sample file. All records are made up for the test."""
    folder = os.path.join(root, "data", "bench", "dev", "m")
    os.makedirs(folder)
    lines = ['{"evaluation_id": "bench/dev/m/1", "sample_id": "a", "evaluation_name": "acc", "model_id": "dev/m", "evaluation": {"score": 1.0, "is_correct": true}}', "",
             '{"evaluation_id": "bench/dev/m/1", "sample_id": "b", "evaluation_name": "acc", "model_id": "dev/m", "evaluation": {"score": 0.0, "is_correct": false}}']
    body = "".join(line + "\n" for line in lines).encode("utf-8")
    with open(os.path.join(folder, "11111111-1111-4111-8111-111111111111_samples.jsonl"), "wb") as f:
        f.write(body)
    run = {
        "evaluation_id": "bench/dev/m/1",
        "model_info": {"id": "dev/m", "name": "m é"},
        "source_metadata": {"source_name": "S"},
        "evaluation_results": [{"evaluation_name": "acc", "score_details": {"score": 0.5}}],
        "detailed_evaluation_results": {
            "file_path": "data/bench/dev/m/11111111-1111-4111-8111-111111111111_samples.jsonl",
            "checksum": hashlib.sha256(body).hexdigest(),
            "total_rows": 3,
        },
    }
    with open(os.path.join(folder, "11111111-1111-4111-8111-111111111111.json"), "w", encoding="utf-8") as f:
        json.dump(run, f, indent=2, ensure_ascii=False)
    empty_run = dict(run, evaluation_id="bench/dev/m/2", detailed_evaluation_results={
        "file_path": "data/bench/dev/m/22222222-2222-4222-8222-222222222222_samples.jsonl",
        "checksum": X.EMPTY_SHA256,
        "total_rows": 0,
    })
    with open(os.path.join(folder, "22222222-2222-4222-8222-222222222222.json"), "w", encoding="utf-8") as f:
        json.dump(empty_run, f, indent=2)
    open(os.path.join(folder, "22222222-2222-4222-8222-222222222222_samples.jsonl"), "w").close()
    with open(os.path.join(folder, "33333333-3333-4333-8333-333333333333.json"), "w") as f:
        f.write('{\n  "evaluation_id": "bench/dev/m/3",\n  "model_info": {')


def test_export_reads_back_to_the_same_tables(spark, small):
    report = jobs.datastore_round_trip_job(spark, small)
    t = Landing(spark, small)
    assert report.count() == t.runs.count()
    bad = report.filter(
        ~(F.col("in_source") & F.col("read_back") & F.col("run_equal") & F.col("metrics_equal") & F.col("samples_equal")
          & F.col("checksum_ok") & F.col("rows_ok"))
    )
    assert bad.count() == 0
    totals = report.agg(F.sum("sample_rows"), F.sum("sample_rows_read")).first()
    assert totals[0] == totals[1] > 0
