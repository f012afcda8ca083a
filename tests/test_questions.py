"""Question difficulty, drill-down, alias proposals and joined loads on small rows made up for the tests."""

import datetime as dt
import json
import math
import random

import pytest

from scorelake.operators import aliases, dedupe
from scorelake.operators import boards as BO
from scorelake.operators import instances as I
from scorelake.operators import questions as Q
from scorelake.operators import runs as R
from scorelake.plans import jobs
from scorelake.plans.landing import Landing
from tests.test_boards import board

SAMPLE = "evaluation_id string, name_join_id string, evaluation_result_id string, result_join_id string, sample_id string, model_id string, is_correct boolean, score double, evaluation_id_validation_status string, line_id long, raw_json string"


def sample(i, eid="b/m", name="name:n", rid=None, question="1", model="m", correct=True, status=I.VALIDATED, raw="{}"):
    return (eid, name, rid, rid or name, question, model, correct, 1.0, status, i, raw)


def pearson(pairs):
    if len(pairs) < 3 or any(max(c) - min(c) < 1e-9 for c in zip(*pairs)):
        return None
    a, b = ([x - sum(c) / len(c) for x in c] for c in zip(*pairs))
    return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))


def test_difficulty_matches_plain_version(spark):
    rng = random.Random(4)
    rows = [sample(i, eid=f"{rng.choice(['b', ''])}/x", question=str(rng.randrange(12)), model=f"m{rng.randrange(9)}", correct=rng.choice([True, False, None]),
                   status=rng.choice([I.VALIDATED, I.REPAIRED, I.FILLED, I.UNVALIDATED])) for i in range(700)]
    rows += [sample(1000 + i, eid="easy/x", question=str(i % 4), model=f"m{i // 4}") for i in range(20)]
    rows += [sample(2000 + i, eid="single/x", question="only", model=f"m{i}", correct=i % 2 == 0) for i in range(5)]
    marks = {}
    for eid, name, _, _, question, model, correct, _, status, *_ in rows:
        if correct is not None and status != I.UNVALIDATED:
            marks.setdefault((eid.split("/")[0] or "unknown_benchmark", name), {}).setdefault(question, {}).setdefault(model, []).append(correct)
    want = {}
    for test, questions in marks.items():
        means = {q: {m: sum(c) / len(c) for m, c in models.items()} for q, models in questions.items()}
        for q, mine in means.items():
            others = {m: [means[o][m] for o in means if o != q and m in means[o]] for m in mine}
            pairs = [(mine[m], sum(o) / len(o)) for m, o in others.items() if o]
            want[(*test, q)] = (len(mine), pytest.approx(sum(mine.values()) / len(mine)), pytest.approx(pearson(pairs)) if pearson(pairs) is not None else None)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in Q.item_difficulty(Q.question_marks(spark.createDataFrame(rows, SAMPLE))).collect()}
    assert got == want and any(d for _, _, d in got.values()) and got["easy", "name:n", "0"] == (5, 1.0, None)


def test_drilldown_takes_texts_from_the_landed_lines(spark):
    metrics = spark.createDataFrame([("r", 0, "id1", "name:a")], "evaluation_id string, metric_index int, evaluation_result_id string, name_join_id string")
    rows = spark.createDataFrame([sample(i, "r", "name:a", None, f"question {i}", raw=json.dumps({"input": {"raw": f"text {i}"}})) for i in (1, 2)], SAMPLE)
    got = Q.metric_drilldown(metrics, rows.drop("raw_json"), rows.select("line_id", "raw_json")).collect()
    assert sorted((r.sample_id, r.question) for r in got) == [("question 1", "text 1"), ("question 2", "text 2")]


def test_drilldown_prefers_result_ids_and_lists_all_candidates(spark):
    metrics = spark.createDataFrame(
        [("r", 0, "id1", "name:a"), ("r", 1, None, "name:b"), ("r", 2, "", "name:b"), ("r", 3, "id1", "name:c"), ("other", 0, "id1", "name:a")],
        "evaluation_id string, metric_index int, evaluation_result_id string, name_join_id string")
    text = lambda asked, answer: json.dumps({"input": {"raw": asked}, "output": {"raw": answer}})
    rows = [
        sample(1, "r", "name:b", "id1", "by id", raw=text("Why?  ", ["a", "b"])),
        sample(2, "r", "name:b", "unknown id", "by name", raw=text(["no text"], "one")),
        sample(3, "r", "name:a", "", "one candidate", raw=text(None, ["a", 1])),
        sample(4, "r", "name:none", None, "no metric"),
        sample(5, "r", "name:a", None, "not trusted", status=I.AMBIGUOUS_LINK),
        sample(6, "r", "name:a", None, "no answer", raw=text("", [])),
    ]
    got = Q.metric_drilldown(metrics, spark.createDataFrame(rows, SAMPLE)).collect()
    assert sorted((r.sample_id, r.metric_index, r.matched_by, r.candidates, r.question, r.response) for r in got) == [
        ("by id", 0, "result_id", 2, "Why?  ", ["a", "b"]), ("by id", 3, "result_id", 2, "Why?  ", ["a", "b"]),
        ("by name", 1, "name", 2, None, ["one"]), ("by name", 2, "name", 2, None, ["one"]),
        ("no answer", 0, "name", 1, "", []), ("one candidate", 0, "name", 1, None, None),
    ]


def test_proposed_aliases(spark):
    uses = ["Org/Model 1"] * 3 + ["org/model-1", "ORG/model_1", "model.1", "unknown/Model-1", "/model-1", "other/model 1", "Ünï/Größe 2", "ünï/größe-2", "größe-2",
            "org/", "org/--", "", "solo", "Org/known", "org/known", "org/known", "org/a-b", "org/A/B"]
    ids = spark.createDataFrame([(u,) for u in uses], "model_id string")
    known = spark.createDataFrame([("Org/known", "x"), ("org/known", "y")], "alias string, canonical_model_id string")
    got = {(r.alias, r.canonical_model_id): (r.records, r.candidates) for r in aliases.propose_aliases(ids, known).collect()}
    both = {(a, main): (1, 2) for a in ("model.1", "unknown/Model-1", "/model-1") for main in ("Org/Model 1", "other/model 1")}
    assert got == both | {("org/model-1", "Org/Model 1"): (1, 1), ("ORG/model_1", "Org/Model 1"): (1, 1), ("ünï/größe-2", "Ünï/Größe 2"): (1, 1),
                          ("größe-2", "Ünï/Größe 2"): (1, 1), ("org/a-b", "org/A/B"): (1, 1)}


def test_board_records_by_value(spark):
    b = board(spark, "wide_csv", "model,acc,error rate\no/m,0.12345678,-2\nplain,,3\n")
    (first, second) = BO.record_fields(b.records).orderBy("evaluation_id").collect()
    assert tuple(first)[3:] == ("o/m", "o/m", ["acc", "error rate"], [0.123457, -2.0], [False, True])
    assert tuple(second)[3:] == ("unknown/plain", "plain", ["error rate"], [3.0], [True])
    record = json.loads(first.line)
    assert record["retrieved_timestamp"] == "1704067200" and record["source_metadata"]["source_name"] == "b"
    bounds = [(r["metric_config"]["min_score"], r["metric_config"]["max_score"]) for r in record["evaluation_results"]]
    assert bounds == [(0.0, 1.0), (-2.0, 1.0)]
    assert R.parse_run_lines(b.as_landed_lines()).where("reject_reason IS NULL").count() == 2


def run_line(i, eid, day, results, **more):
    record = {"evaluation_id": eid, "model_info": {"id": "m"}, "evaluation_results": results, **more}
    return (i, "runs.jsonl", i, day, dt.datetime(2024, 1, day), json.dumps(record))


LINES = "line_id bigint, file_path string, line_no int, batch int, landed_at timestamp, line string"


def test_runs_and_boards_load_in_one_order(spark, tmp_path):
    result = {"evaluation_name": "acc", "score_details": {"score": 0.5}, "evaluation_timestamp": "2023-05-01T00:00:00Z"}
    b = board(spark, "wide_csv", "model,acc\no/m,0.25\n")
    (record,) = b.records.collect()
    lines = [
        run_line(1, record.evaluation_id, 2, [{}, result], retrieved_timestamp="1.5", source_metadata={"source_organization_name": "org"}),  # lands after the board's record
        run_line(2, "new", 3, [result], source_metadata={"source_name": "s"}, evaluation_timestamp="10"),
        run_line(3, "new", 4, []),  # replaces the run and leaves no metric
    ]
    spark.createDataFrame(lines[:1], LINES).write.parquet(f"{tmp_path}/a/run_lines.parquet")
    spark.createDataFrame(lines[1:2], LINES).write.parquet(f"{tmp_path}/b/run_lines.parquet")
    spark.createDataFrame(lines[1:], LINES).write.parquet(f"{tmp_path}/c/run_lines.parquet")
    for folder in "abc":
        b.t.board_files.write.parquet(f"{tmp_path}/{folder}/board_files.parquet")
        b.t.board_sources.write.parquet(f"{tmp_path}/{folder}/board_sources.parquet")
    load = lambda folder: {r.evaluation_id: tuple(r)[1:] for r in jobs.build_serving_tables_job(spark, f"{tmp_path}/{folder}").collect()}
    at = lambda *a: dt.datetime(*a)
    assert load("a") == {record.evaluation_id: (1, None, "m", "acc", 0.5, at(1970, 1, 1, 0, 0, 1, 500000), None, at(2023, 5, 1), at(2024, 1, 2))}
    of_board = (0, "b", "o/m", "acc", 0.25, at(2024, 1, 1), None, None, at(2024, 1, 1))
    assert load("b") == {record.evaluation_id: of_board, "new": (0, "s", "m", "acc", 0.5, None, at(1970, 1, 1, 0, 0, 10), at(2023, 5, 1), at(2024, 1, 3))}
    assert load("c") == {record.evaluation_id: of_board}


def test_a_changed_score_is_a_conflict_despite_its_fingerprint(spark):
    result = lambda x: [{"evaluation_name": "e", "score_details": {"score": x}}]
    same = {"dedupe_identity": {"run_fingerprint": "f"}}
    runs = spark.createDataFrame([run_line(1, "A", 1, result(1), **same), run_line(2, "A", 2, result(1), **same), run_line(3, "A", 3, result(2), **same)], LINES)
    accepted = Landing(spark, None, frames={"run_lines": runs}).accepted_runs
    assert [tuple(r) for r in dedupe.quarantine_conflicts(accepted).collect()] == [(3, "A", 1)]


def test_regressions_compare_with_the_latest_run_that_asked(spark):
    rows = [sample(1, "b/1", correct=True), sample(2, "b/3", correct=False), sample(3, "b/2", question="2"), sample(4, "b/4", correct=False), sample(5, "b/5", correct=True),
            sample(6, "b/5", correct=False), sample(7, "b/0", correct=True), sample(8, "b/3", model="other", correct=True), sample(9, "c/3", correct=True)]
    at = lambda day: dt.datetime(2024, 1, day)
    times = spark.createDataFrame([("b/1", at(1), None), ("b/2", at(2), None), ("b/3", at(9), at(3)), ("b/4", at(3), None), ("b/5", at(5), None), ("b/0", None, None), ("c/3", at(4), None)],
                                  "evaluation_id string, retrieved_at timestamp, evaluation_timestamp timestamp")
    got = Q.question_regressions(Q.question_marks(spark.createDataFrame(rows, SAMPLE), ["evaluation_id"]), times).collect()
    assert sorted((r.evaluation_id, r.model_id, r.previous_evaluation_id, r.change, r.old_mark, r.new_mark) for r in got) == [
        ("b/3", "m", "b/1", "worse", 1.0, 0.0), ("b/5", "m", "b/4", "better", 0.0, 0.5)]


def test_metric_history_rebuilds_the_table_of_any_moment(spark):
    rng = random.Random(6)
    lines = []
    for i in range(60):
        results = [{"evaluation_name": "n", "score_details": {"score": rng.choice([0.1, 0.2, "nan"])}} for _ in range(rng.randrange(3))]
        day = rng.randrange(1, 12)
        lines.append((i, f"f{rng.randrange(3)}", i, day, dt.datetime(2024, 1, day), json.dumps({"evaluation_id": rng.choice("AB"), "model_info": {"id": rng.choice("mm n".split())}, "evaluation_results": results})))
    accepted = Landing(spark, None, frames={"run_lines": spark.createDataFrame(lines, LINES)}).accepted_runs
    rows = R.metric_versions(accepted).collect()
    for day in range(0, 13):
        moment, last = dt.datetime(2024, 1, day + 1), {}
        for line in sorted((r for r in lines if r[4] <= moment), key=lambda r: (r[4], r[1], r[2])):
            record = json.loads(line[5])
            last[record["evaluation_id"]] = record
        want = sorted((e, i, r["model_info"]["id"], str(float(x["score_details"]["score"]))) for e, r in last.items() for i, x in enumerate(r["evaluation_results"]))
        got = sorted((r.evaluation_id, r.metric_index, r.model_id, str(r.score)) for r in rows if r.valid_from <= moment and (r.valid_to is None or moment < r.valid_to))
        assert got == want
    seen = {(r.evaluation_id, r.metric_index, r.valid_from): r for r in rows}
    for r in rows:  # no period could have been longer
        after = seen.get((r.evaluation_id, r.metric_index, r.valid_to))
        assert r.valid_from != r.valid_to and (after is None or (after.model_id, str(after.score)) != (r.model_id, str(r.score)))


def test_board_changes(spark):
    texts = ["model,a,b\no/m,1,2\no/n,5,\no/n,7,\n", "model,a,b\no/m,1,3\n", "model,a,b\n", "model,a\no/m,4\n"]
    b = board(spark, "wide_csv", *texts)
    got = sorted((r.file_id, r.model_id, r.evaluation_name, r.change, r.old_score, r.new_score) for r in BO.board_changes(b.inputs, b.scores, b.status).collect())
    assert got == [(0, "o/m", "a", "entered", None, 1.0), (0, "o/m", "b", "entered", None, 2.0), (0, "o/n", "a", "entered", None, 6.0), (1, "o/m", "b", "changed", 2.0, 3.0),
                   (1, "o/n", "a", "left", 6.0, None), (2, "o/m", "a", "left", 1.0, None), (2, "o/m", "b", "left", 3.0, None), (3, "o/m", "a", "entered", None, 4.0)]


def test_copies_of_a_run_count_once_and_share_its_samples(spark, tmp_path):
    result = lambda x: [{"evaluation_name": "e", "score_details": {"score": x}}]
    file = lambda name: {"detailed_evaluation_results": {"file_path": name}}
    runs = [run_line(1, "A", 1, result(1), retrieved_timestamp="5", **file("f1.jsonl")), run_line(2, "B", 2, result(1), retrieved_timestamp="3", **file("f1.jsonl")),  # copies; B was retrieved first
            run_line(3, "A", 3, result(2)), run_line(4, "B", 4, result(2)), run_line(5, "B", 5, result(1)),  # two conflicts and a repeat
            run_line(6, "C", 1, result(7), **file("f2.jsonl")), run_line(7, "D", 1, result(8), **file("f2.jsonl")), run_line(8, "", 1, [])]
    line = lambda i, path, own: (i, path, i, 1, dt.datetime(2024, 1, 1), json.dumps({"sample_id": str(i), "evaluation_name": "e", "model_id": "m", "evaluation_id": own}))
    samples = [line(1, "x/f1.jsonl", "A"), line(2, "x/f1.jsonl", "B"), line(3, "x/f1.jsonl", None), line(4, "x/f2.jsonl", "C")]
    spark.createDataFrame(runs, LINES).write.parquet(f"{tmp_path}/run_lines.parquet")
    spark.createDataFrame(samples, LINES).write.parquet(f"{tmp_path}/sample_lines.parquet")
    got = sorted(tuple(r) for r in jobs.deduplicated_ingest_job(spark, str(tmp_path)).collect())
    assert got == [("B", "m", 1, 2, 1, 3), ("C", "m", 0, 0, 1, 0), ("D", "m", 0, 0, 1, 0)]
