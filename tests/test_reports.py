"""Reports over the serving tables match plain-Python computations over the same rules."""

import math
from collections import defaultdict

import pytest

from scorelake.plans import jobs
from tests import brute


@pytest.fixture(scope="module")
def tables(small):
    runs, metrics, _, _ = brute.aggregate_tables(small)
    links, kept, table = brute.instance_tables(small, runs)
    return runs, metrics, table


def test_table_stats(spark, small, tables):
    runs, metrics, table = tables
    row = jobs.table_stats_job(spark, small).collect()[0]
    assert row.evaluation_runs == len(runs)
    assert row.evaluation_metrics == len(metrics)
    assert row.models == len({r["model_id"] for r in runs.values()})
    assert row.metric_kinds == len({m["metric_kind"] for m in metrics if m["metric_kind"] is not None})
    assert row.instance_rows == len(table)


def test_top_models(spark, small, tables):
    runs, metrics, _ = tables
    groups = defaultdict(list)
    for m in metrics:
        r = runs[m["evaluation_id"]]
        key = (r["model_id"], r["source_name"], m["metric_name"] or m["evaluation_name"], m["metric_kind"] or "unknown")
        groups[key].append(m)
    lib_of = {}
    got = jobs.top_models_job(spark, small).collect()
    assert len(got) == 20
    for g in got:
        rows = groups[(g.model_id, g.source_name, g.metric_name, g.metric_kind)]
        assert g.observations == len(rows)
        mean = sum(m["score"] for m in rows) / len(rows)
        assert brute.close(g.avg_score, mean) or (math.isnan(mean) and math.isnan(g.avg_score))
        lib_of[(g.model_id, g.source_name, g.metric_name, g.metric_kind)] = g.lower_is_better
    keys = [(-g.avg_score if not g.lower_is_better else g.avg_score) for g in got if not math.isnan(g.avg_score)]
    assert keys == sorted(keys)


def test_join_integrity(spark, small, tables):
    runs, metrics, table = tables
    row = jobs.join_integrity_job(spark, small).collect()[0]
    by_rid = {(m["evaluation_id"], m["evaluation_result_id"]) for m in metrics if m["evaluation_result_id"] is not None}
    by_name = defaultdict(list)
    for m in metrics:
        by_name[(m["evaluation_id"], m["name_join_id"])].append(m)
    exact = sum(1 for i in table.values() if (i["evaluation_id"], i["evaluation_result_id"]) in by_rid)
    named = sum(
        1
        for i in table.values()
        if any(
            m["evaluation_result_id"] is None or i["evaluation_result_id"] is None
            for m in by_name[(i["evaluation_id"], i["name_join_id"])]
        )
    )
    assert row.aggregate_metrics_total == len(metrics)
    assert row.instance_rows_total == len(table)
    assert row.instance_rows_joined_by_evaluation_result_id == exact
    assert row.instance_rows_joined_by_name_fallback == named
    assert row.instance_rows_joined_to_aggregate == exact + named
    statuses = [i["status"] for i in table.values()]
    assert row.instance_rows_validated_from_detailed_results == statuses.count("validated_from_detailed_results")


def test_orphan_runs(spark, small, tables):
    runs, _, table = tables
    per = defaultdict(lambda: [0, 0])
    for i in table.values():
        per[i["evaluation_id"]][0] += 1
        if i["status"] in ("repaired_from_detailed_results", "filled_from_detailed_results"):
            per[i["evaluation_id"]][1] += 1
    expected = []
    for r in runs.values():
        if r["detailed_results_file_key"] is None:
            continue
        n, fixed = per[r["evaluation_id"]]
        total = r["detailed_results_total_rows"]
        issue = ("missing_ingested_instances" if n == 0 else "repaired_instance_evaluation_id" if fixed > 0
                 else "partial_instance_ingest" if total is not None and n < total else None)
        if issue:
            rank = {"missing_ingested_instances": 0, "partial_instance_ingest": 1}.get(issue, 2)
            expected.append((rank, r["evaluation_id"], issue))
    expected.sort()
    got = jobs.orphan_runs_job(spark, small).collect()
    assert [(g.evaluation_id, g.issue_type) for g in got] == [(e[1], e[2]) for e in expected[:100]]
