"""Leaderboard conversion on small snapshots made up for the test, with the expected scores written out."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from scorelake.functions import variant as V
from scorelake.operators import boards as BO
from scorelake.plans.boards import BoardRun
from scorelake.plans.landing import Landing

FILES = "file_id bigint, source_key string, path string, size bigint, content string, landed_at timestamp"
SOURCES = "source_key string, source_order int, shape string, model_columns array<string>, metric_columns array<string>, row_limit int, retrieved_at string"


def board(spark, shape, *contents, paths=None, models=("model",), metrics=None, limit=None):
    """A conversion of one board with these snapshots."""
    at = dt.datetime(2024, 1, 1)
    names = paths or [f"file-{i}" for i in range(len(contents))]
    files = spark.createDataFrame([(i, "b", p, len(c), c, at) for i, (p, c) in enumerate(zip(names, contents))], FILES)
    sources = spark.createDataFrame([("b", 0, shape, list(models), metrics, limit, "1704067200")], SOURCES)
    return BoardRun(Landing(spark, None, frames={"board_files": files, "board_sources": sources}))


def scores(df):
    return {r.evaluation_name: r.score for r in df.collect()}


def test_json_rows_keep_numbers(spark):
    text = '{"rows": [{"row": {"model": "o/m", "tiny": 0.00001, "exp": 1e3, "big": 12345678.5, "whole": 70.0, "text": "1e3", "part": "85%", "none": null, "yes": true}}]}'
    b = board(spark, "wide_json_rows", text)
    assert scores(BO.wide_board_scores(b.inputs, b.cells, b.models)) == {"tiny": 0.00001, "exp": 1000.0, "big": 12345678.5, "whole": 70.0, "part": 85.0}
    cells = {r.header: r.cell for r in BO.board_cells(b.inputs).collect()}
    assert (cells["tiny"], cells["big"], cells["whole"], cells["none"], cells["yes"]) == ("0.00001", "12345678.5", "70.0", "null", "true")


def test_a_null_model_cell_gives_way_to_the_next_column(spark):
    b = board(spark, "wide_json_rows", '{"rows": [{"row": {"model": null, "name": "o/m", "x": 1}}]}', models=("model", "name"))
    assert [r.model_id for r in b.models.collect()] == ["o/m"]


def test_map_rows_keep_numbers_and_order(spark):
    text = '[{"model": "o/m", "result_metrics": {"z": 0.00001, "a": "x", "b": 1e3, "c": "1e3"}, "result_metrics_average": "7,5%", "result_metrics_npm": null}]'
    b = board(spark, "map_rows", text)
    rows = BO.map_board_scores(b.inputs, b.models).orderBy("position").collect()
    assert [(r.position, r.evaluation_name, r.score) for r in rows] == [(0, "z", 0.00001), (1, "b", 1000.0), (2, "result_metrics_average", 75.0)]


def test_percent_scores(spark):
    b = board(spark, "percent_csv", "Model,Model Type,A,B\no/m,big,85,0.5\nrandom,x,1,1\n,x,2,2\n", models=("Model",), metrics=["A", "B"])
    rows = BO.percent_board_scores(b.inputs, b.cells, b.models).collect()
    assert {(r.model_id, r.model_type, r.evaluation_name, r.score) for r in rows} == {("o/m", "big", "A", 0.85), ("o/m", "big", "B", 0.5)}


def test_task_scores(spark):
    result = lambda name, **kinds: {"benchmarkTaskName": name, "result": kinds}
    tasks = [result("a  b", numericResult={"value": 0.5, "confidenceInterval": 0.1}), result("c", numericResultNullable={"value": 2}), result("d")]
    text = json.dumps({"rows": [{"modelVersionSlug": "s", "modelVersionName": " ", "taskResults": tasks}, {"modelVersionSlug": "", "taskResults": tasks}]})
    rows = BO.task_board_scores(board(spark, "task_rows", text).inputs).orderBy("position").collect()
    assert [(r.model_id, r.evaluation_name, r.score, r.ci_lower, r.ci_upper) for r in rows] == [("unknown/s", "a b", 0.5, -0.1, 0.1), ("unknown/s", "c", 2.0, None, None)]


def test_only_selected_summaries_can_fail_a_board(spark):
    good = '{"meta": {"model": "o/m"}, "results": [{"task": "t", "pass@1": 0.25}]}'
    paths = ["community_results/a.json", "community_results/README.md"]
    b = board(spark, "summary_files", good, "# no JSON", paths=paths)
    assert [(r.model_id, r.result_count) for r in b.records.collect()] == [("o/m", 1)]
    bad = board(spark, "summary_files", good, good + " more", paths=["community_results/a.json", "community_results/b.json"])
    assert [r.status for r in bad.status.collect()] == ["failed"] and bad.records.isEmpty()


def test_very_long_board_and_cell(spark):
    long = "x" * 21_000_000
    b = board(spark, "wide_json_rows", json.dumps({"rows": [{"row": {"model": "o/m", "note": long, "s": 1}}]}))
    assert scores(BO.wide_board_scores(b.inputs, b.cells, b.models)) == {"s": 1.0}
    c = board(spark, "wide_csv", f"model,note,s\no/m,{'y' * 200_000},1\n")
    assert scores(BO.wide_board_scores(c.inputs, c.cells, c.models)) == {"s": 1.0}


@pytest.mark.parametrize("text, found", [
    ('{"a": 1}', '{"a":1}'), (' {"a": 1} ', '{"a":1}'), ('{"a": 1, "a": 2}', '{"a":2}'), ("7", "7"), ("null", "null"),
    ('{"a": 1} more', None), ('{"a": 1}{"b": 2}', None), ('{"a": 1}, {"b": 2}', None), ('{"a": 1}] more', None), ('{"a": 1', None),
    ("{'a': 1}", None), ('{"a": NaN}', None), ("", None), (None, None),
])
def test_only_whole_json_texts_parse(spark, text, found):
    df = spark.createDataFrame([(text,)], "t string").select(V.parse(F.col("t")).alias("v"))
    assert df.select(F.to_json("v")).first()[0] == found
