"""The core ingest tables match a plain-Python version of the same rules."""

import pytest

from scorelake.plans import jobs
from tests import brute


@pytest.fixture(scope="module")
def expected(small):
    runs, metrics, rejects, report = brute.aggregate_tables(small)
    links, kept, table = brute.instance_tables(small, runs)
    return dict(runs=runs, metrics=metrics, rejects=rejects, report=report, links=links, kept=kept, table=table)


def test_run_rejects(spark, small, expected):
    got = sorted((r.line_id, r.reason) for r in jobs.run_rejects_job(spark, small).collect())
    assert got == sorted(expected["rejects"])


def test_aggregate_report(spark, small, expected):
    row = jobs.aggregate_ingest_report_job(spark, small).collect()[0].asDict()
    assert row == expected["report"]


def test_runs(spark, small, expected):
    got = {r.evaluation_id: r for r in jobs.evaluation_runs_job(spark, small).collect()}
    assert set(got) == set(expected["runs"])
    for eid, e in expected["runs"].items():
        g = got[eid]
        assert g.model_id == e["model_id"]
        assert g.detailed_results_file_path == e["detailed_results_file_path"]
        assert g.detailed_results_file_key == e["detailed_results_file_key"]
        assert g.detailed_results_total_rows == e["detailed_results_total_rows"]


def test_metrics(spark, small, expected):
    got = {(r.evaluation_id, r.metric_index): r for r in jobs.evaluation_metrics_job(spark, small).collect()}
    exp = {(m["evaluation_id"], m["metric_index"]): m for m in expected["metrics"]}
    assert set(got) == set(exp)
    for k, e in exp.items():
        g = got[k]
        for c in ["evaluation_name", "evaluation_result_id", "name_join_id", "result_join_id", "join_key_source",
                  "metric_name", "metric_kind"]:
            assert getattr(g, c) == e[c], (k, c)
        assert brute.close(g.score, e["score"])


def test_links(spark, small, expected):
    got = {r.file_path: r for r in jobs.sample_file_links_job(spark, small).collect()}
    assert set(got) == set(expected["links"])
    for p, e in expected["links"].items():
        g = got[p]
        assert (g.file_key, g.claiming_runs, g.file_link_lookup_status, g.expected_evaluation_id) == (
            e["file_key"], e["claiming_runs"], e["status"], e["expected"])


def test_instances(spark, small, expected):
    got = {(r.evaluation_id, r.sample_id, r.result_join_id): r for r in jobs.instance_evaluations_job(spark, small).collect()}
    assert set(got) == set(expected["table"])
    for k, e in expected["table"].items():
        assert got[k].evaluation_id_validation_status == e["status"]
        assert got[k].ingest_source_path == e["file_path"]


def test_instance_report(spark, small, expected):
    got = {r.file_path: r for r in jobs.instance_ingest_report_job(spark, small).collect()}
    assert set(got) == set(expected["links"])
    for p in got:
        rows = [k for k in expected["kept"] if k["file_path"] == p]
        assert got[p].instance_rows_ingested == len(rows)
        assert got[p].instance_rows_repaired == sum(r["status"] == "repaired_from_detailed_results" for r in rows)
