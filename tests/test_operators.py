"""Single operators on small hand-built rows, including odd ones (nulls, ties, repeats)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorelake.functions import boards as B
from scorelake.functions import keys, text
from scorelake.functions import variant as V
from scorelake.operators import boards as BO
from scorelake.operators import instances as I
from scorelake.operators import runs as R


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_file_link_key(spark):
    got = one_col(
        spark,
        [
            "data/a/B/2D74D764-4096-44E3-B000-000000000028_samples.JSONL",
            "x/run-2d74d764-4096-44e3-b000-000000000028.json",
            "x/2d74d764-4096-94e3-b000-000000000028.jsonl",
            "dir/Results.jsonl",
            "dir/",
            None,
        ],
        keys.file_link_key,
    )
    assert got == [
        "uuid:2d74d764-4096-44e3-b000-000000000028",
        "uuid:2d74d764-4096-44e3-b000-000000000028",
        "name:2d74d764-4096-94e3-b000-000000000028.jsonl",
        "name:results.jsonl",
        None,
        None,
    ]


def test_name_join_id_and_blank(spark):
    assert one_col(spark, ["  MMLU  Pro\t", "a"], text.name_join_id) == ["name:mmlu pro", "name:a"]
    assert one_col(spark, [" 　 ", "", "x", None], text.is_blank) == [True, True, False, True]


def test_lenient_score(spark):
    lines = ['{"s": 0.5}', '{"s": true}', '{"s": false}', '{"s": "0.5"}', '{"s": "NaN"}', '{"s": "-inf"}',
             '{"s": "1_000"}', '{"s": "x"}', '{"s": null}', '{"s": 3}']
    got = one_col(spark, lines, lambda c: V.lenient_score(V.get(V.parse(c), "$.s")))
    assert got[:4] == [0.5, 1.0, 0.0, 0.5]
    assert got[4] != got[4] and got[5] == float("-inf")
    assert got[6:9] == [None, None, None] and got[9] == 3.0


def test_board_rules(spark):
    cleaned = one_col(
        spark,
        ["[org/m](https://u)", '<a href="u">m *</a>', "﻿  a   b ", "", None, '<a href="u">x/y ⚠️</a>'],
        B.clean_model,
    )
    assert cleaned == ["org/m", "m", "a b", "unknown-model", "unknown-model", "x/y"]
    nums = one_col(spark, ["1,200", "85%", "1e3", ".5", "3/4", "(1.9, 2.0)", "n/a", " -2.5 ", ""], B.parse_board_number)
    assert nums == [1200.0, 85.0, None, None, None, None, None, -2.5, None]
    assert one_col(spark, ["Avg Error", "Sentiment", "Score"], B.lower_is_better) == [True, True, False]
    assert one_col(spark, ["GitHub", "Score", "#Params (B)"], B.skip_header) == [True, False, True]


def landed(spark, rows):
    base = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, f"f{i % 2}", i, 0, base + dt.timedelta(minutes=i), line) for i, line in enumerate(rows)],
        "line_id bigint, file_path string, line_no int, batch int, landed_at timestamp, line string",
    )


def test_run_rejects_and_last_wins(spark):
    # Made-up run lines for the test, covering each reject reason and a replaced run.
    lines = [
        "",
        '{"evaluation_id": "a", "model_info": {"id": "m"}, "evaluation_results": [{"evaluation_name": "x", "score_details": {"score": 1}}]}',
        "{not json",
        "[1, 2]",
        '{"evaluation_id": "  ", "model_info": {"id": "m"}}',
        '{"evaluation_id": 5, "model_info": {"id": "m"}}',
        '{"evaluation_id": "b", "model_info": "m"}',
        '{"evaluation_id": " a ", "model_info": {"id": "m2"}}',
    ]
    parsed = R.parse_run_lines(landed(spark, lines))
    reasons = sorted((r.line_id, r.reason) for r in R.run_rejects(parsed).collect())
    assert reasons == [(0, "blank_line"), (2, "invalid_json"), (3, "not_object"), (4, "missing_evaluation_id"),
                       (5, "missing_evaluation_id"), (6, "missing_model_id")]
    winners = R.winning_records(R.accepted_records(parsed))
    runs = R.extract_runs(winners).collect()
    assert [(r.evaluation_id, r.model_id) for r in runs] == [("a", "m2")]
    assert R.explode_metrics(winners).count() == 0


def inst(spark, rows):
    cols = ("line_id bigint, file_path string, line_no int, landed_at timestamp, evaluation_id string, sample_id string, "
            "result_join_id string, name_join_id string, original_evaluation_id string, "
            "evaluation_id_validation_status string")
    base = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, "f", i, base + dt.timedelta(minutes=t), *r) for i, (t, *r) in enumerate(rows)], cols)


def test_last_wins_with_removals(spark):
    rows = [
        (0, "wrong", "s1", "k", "name:k", "wrong", I.UNVALIDATED),
        (1, "run", "s1", "k", "name:k", "wrong", I.REPAIRED),
        (2, "other", "s2", "k", "name:k", "other", I.UNVALIDATED),
        (3, "run", "s2", "k", "name:zz", "other", I.REPAIRED),
        (5, "late", "s3", "k", "name:k", "late", I.UNVALIDATED),
        (4, "run", "s3", "k", "name:k", "late", I.REPAIRED),
        (6, "run", "s1", "k", "name:k", "run", I.VALIDATED),
    ]
    got = sorted((r.evaluation_id, r.sample_id, r.line_id) for r in I.last_wins_with_removals(inst(spark, rows)).collect())
    assert got == [("late", "s3", 4), ("other", "s2", 2), ("run", "s1", 6), ("run", "s2", 3), ("run", "s3", 5)]


def test_board_sample_quotas(spark):
    recs = [(f"s1/{i}", "s1") for i in range(1)] + [(f"s2/{i}", "s2") for i in range(5)] + [(f"s3/{i}", "s3") for i in range(50)]
    records = spark.createDataFrame(recs, "evaluation_id string, source_key string")
    sources = spark.createDataFrame([("s1", 0), ("s2", 1), ("s3", 2), ("s4", 3)], "source_key string, source_order int")
    got = BO.board_sample(records, sources, target_rows=6, min_per_source=3, seed=42).groupBy("source_key").count()
    assert {r[0]: r[1] for r in got.collect()} == {"s1": 1, "s2": 3, "s3": 2}
    big = BO.board_sample(records, sources, target_rows=500, min_per_source=3, seed=7)
    assert big.count() == 56 and big.select("evaluation_id").distinct().count() == 56
    again = BO.board_sample(records, sources, target_rows=20, min_per_source=3, seed=42)
    assert sorted(r[0] for r in again.collect()) == sorted(
        r[0] for r in BO.board_sample(records, sources, target_rows=20, min_per_source=3, seed=42).collect()
    )


def test_content_identity_compares_results_of_any_kind(spark):
    from scorelake.functions import variant as V
    from scorelake.operators.dedupe import content_identity

    # Made-up records.
    same = ['{"evaluation_id": "a", "evaluation_results": [1, {"x": 2}]}', '{"evaluation_results": [{"x": 2}, 1], "evaluation_id": "b"}']
    others = ['{"evaluation_results": "none"}', '{"evaluation_results": {"x": 1}}', '{"evaluation_results": {"x": 2}}', '{"evaluation_results": []}', "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(same + others)], "i int, line string")
    ids = [r[1] for r in sorted(rows.select("i", content_identity(V.parse(rows["line"]))).collect())]
    assert ids[0] == ids[1] and len(set(ids)) == 6
