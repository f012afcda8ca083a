"""One function per job, each taking a session and the folder of landed tables.

These are the entry points a scheduler calls; each returns a DataFrame (jobs that write tables write
them first and return a DataFrame over what they wrote).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import abilities
from scorelake.operators import aliases as A
from scorelake.operators import boards as BO
from scorelake.operators import comparisons as C
from scorelake.operators import dedupe as DD
from scorelake.operators import discovery as D
from scorelake.operators import instances as I
from scorelake.operators import normalize as N
from scorelake.operators import questions as Q
from scorelake.operators import ratings as RT
from scorelake.operators import registry as G
from scorelake.operators import reports
from scorelake.operators import store as S
from scorelake.operators import runs as R
from scorelake.operators import usage as U
from scorelake.plans.boards import BoardRun
from scorelake.sources import datastore as DS
from scorelake.sources import export as X
from scorelake.streaming import ingest as ST
from scorelake.plans.landing import Landing


def top_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Best models by mean score per model, source and metric (default filters and limit)."""
    t = Landing.shared(spark, folder)
    return reports.top_models(t.metrics, t.runs)


def metric_slice_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.metric_slice(t.metrics, t.runs).drop("lower_is_better")


def run_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).run_rejects


def evaluation_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).runs.select(
        "evaluation_id",
        "schema_version",
        "model_id",
        "model_name",
        "model_developer",
        "source_type",
        "eval_library_name",
        "detailed_results_file_path",
        "detailed_results_file_key",
        "detailed_results_total_rows",
    )


def evaluation_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).metrics.select(
        "evaluation_id",
        "metric_index",
        "evaluation_name",
        "evaluation_result_id",
        "name_join_id",
        "result_join_id",
        "join_key_source",
        "metric_name",
        "metric_kind",
        "lower_is_better",
        "score",
        "source_ref",
    )


def aggregate_ingest_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return R.aggregate_ingest_report(Landing.shared(spark, folder).parsed_runs)


def sample_file_links_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).links


def instance_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).instance_records.select(
        "line_id",
        "file_path",
        "original_evaluation_id",
        "sample_id",
        "evaluation_name",
        "model_id",
        "evaluation_result_id",
        "score",
        "is_correct",
        "input_tokens",
        "output_tokens",
        "latency_ms",
    )


def instance_evaluations_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).instances.select(
        "evaluation_id",
        "sample_id",
        "result_join_id",
        "original_evaluation_id",
        "evaluation_id_validation_status",
        "evaluation_name",
        "name_join_id",
        "join_key_source",
        "model_id",
        "score",
        "is_correct",
        "ingest_source_path",
    )


def instance_ingest_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return I.instance_ingest_report(t.linked_instances, t.links)


def table_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.table_stats(t.runs, t.metrics, t.instances)


def join_integrity_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.join_integrity(t.runs, t.metrics, t.instances)


def instances_by_result_id_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.instances_by_result_id(t.instances, t.metrics)


def instances_by_name_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.instances_by_name(t.instances, t.metrics)


def run_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.run_coverage(t.runs, t.instances).select(
        "evaluation_id", "detailed_results_total_rows", "ingested_instance_rows", "repaired_instance_rows"
    )


def orphan_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.orphan_runs(t.runs, t.instances)


def identifier_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.identifier_summary(t.metrics, t.instances)


def repaired_instance_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repaired_instance_examples(Landing.shared(spark, folder).instances)


def unvalidated_instance_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unvalidated_instance_examples(Landing.shared(spark, folder).instances)


def aggregate_metric_examples_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.aggregate_metric_examples(Landing.shared(spark, folder).metrics)


# Discovery and usage.


def list_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return D.list_sources(t.runs, t.metrics)


def list_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.list_models(Landing.shared(spark, folder).runs)


def list_evaluations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return D.list_evaluations(t.metrics, t.runs)


def busiest_model(runs: DataFrame) -> str | None:
    """The model with the most runs (ties by id): the default subject of single-model reports."""
    row = runs.groupBy("model_id").count().orderBy(F.desc("count"), "model_id").select("model_id").first()
    return row[0] if row else None


def model_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of the most-evaluated model."""
    t = Landing.shared(spark, folder)
    return D.model_coverage(t.runs, t.metrics, busiest_model(t.runs))


def multi_source_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.multi_source_models(Landing.shared(spark, folder).runs)


def run_timestamps_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.run_timestamps(Landing.shared(spark, folder).runs)


def instance_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    return D.instance_usage(Landing.shared(spark, folder).instances)


def approx_models_per_source_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return D.approx_models_per_source(t.runs, t.instances)


def model_efficiency_job(spark: SparkSession, folder: str) -> DataFrame:
    return U.model_efficiency(Landing.shared(spark, folder).instances)


def latency_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return U.latency_quantiles(Landing.shared(spark, folder).instances)


def item_difficulty_job(spark: SparkSession, folder: str) -> DataFrame:
    """Models, accuracy and discrimination of every test question."""
    t = Landing.shared(spark, folder)
    return Q.item_difficulty(t.materialize(Q.question_marks(t.instances), "question_marks"))


def fair_accuracy_job(spark: SparkSession, folder: str) -> DataFrame:
    """The accuracy of every model on whole tests, fair to models that answered harder questions."""
    t = Landing.shared(spark, folder)
    return abilities.fair_accuracy(t.materialize(Q.question_marks(t.instances), "question_marks"))


def compare_models_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each pair of models on each test they share questions of, with the chance that their difference is luck."""
    t = Landing.shared(spark, folder)
    marks = t.materialize(Q.question_marks(t.instances), "question_marks")
    return C.compare_models(t.materialize(C.question_wins(marks), "question_wins"))


def question_regressions_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each run of a model got worse or better at than the run before."""
    t = Landing.shared(spark, folder)
    return Q.question_regressions(Q.question_marks(t.instances, ["evaluation_id"]), D.run_timestamps(t.runs))


def metric_drilldown_job(spark: SparkSession, folder: str) -> DataFrame:
    """The scored samples behind every reported metric, with question and response."""
    t = Landing.shared(spark, folder)
    return Q.metric_drilldown(t.metrics, t.instances, t.sample_texts)


# Registry, normalization and comparisons.


def canonical(t: Landing) -> DataFrame:
    return t.canonical


def canonical_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    return G.canonical_metrics_view(canonical(Landing.shared(spark, folder)))


def canonical_models_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return G.canonical_models(t.runs, t.model_aliases).select("evaluation_id", "model_id", "canonical_model_id", "aliased")


def propose_model_aliases_job(spark: SparkSession, folder: str) -> DataFrame:
    """Model ids of runs and leaderboards that may be other spellings of a known model."""
    t = Landing.shared(spark, folder)
    return A.propose_aliases(t.runs.select("model_id").unionAll(t.boards.records.select("model_id")), t.model_aliases)


def percentile_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return N.percentile_scores(N.model_values(canonical(t))).drop("lower_is_better")


def zscore_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return N.zscore_scores(N.model_values(canonical(t)))


def score_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return N.score_outliers(N.model_values(canonical(t)))


def minmax_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scaling of every source's identities whose rows all have verified bounds; the others are listed in a table beside it."""
    t = Landing.shared(spark, folder)
    cm = canonical(t)
    identities = t.materialize(N.bounded_identities(cm), "identity_bounds")
    t.materialize(identities.filter(~F.col("bounded")).select(*N.GROUP), "identities_without_bounds")
    bounded = identities.filter("bounded")
    if bounded.isEmpty():
        raise ValueError("no metric has verified registry bounds for all of its rows")
    return N.minmax_scores(cm, bounded)


def oriented_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.oriented_scores(Landing.shared(spark, folder).metrics)


def model_map(t: Landing) -> DataFrame:
    """Raw model id to canonical model id, from the alias table."""
    return t.model_aliases.select(F.col("alias").alias("model_id"), "canonical_model_id")


def busiest_canonical_name(cm: DataFrame) -> str | None:
    """The canonical evaluation reported by the most sources; ties by the smaller name."""
    row = (
        cm.filter(F.col("canonical_name").isNotNull())
        .groupBy("canonical_name")
        .agg(F.count_distinct("source").alias("n"))
        .orderBy(F.desc("n"), "canonical_name")
        .first()
    )
    return row[0] if row else None


def ranking_comparison_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    cm = canonical(t)
    return N.ranking_comparison(cm, model_map(t), busiest_canonical_name(cm))


def rank_flips_job(spark: SparkSession, folder: str, top_n: int | None = None) -> DataFrame:
    """Flips between the two sources that rank the most shared models on the busiest canonical evaluation."""
    t = Landing.shared(spark, folder)
    cm = canonical(t)
    ranks = N.ranking_comparison(cm, model_map(t), busiest_canonical_name(cm))
    top = ranks.groupBy("source").count().orderBy(F.desc("count"), "source").limit(2).collect()
    if len(top) < 2:
        return N.rank_flips(ranks, "", "", top_n)
    return N.rank_flips(ranks, top[0][0], top[1][0], top_n)


def model_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """One rating per canonical model from all its comparisons within shared evaluations."""
    t = Landing.shared(spark, folder)
    return RT.model_ratings(t.materialize(N.canonical_model_values(N.model_values(canonical(t)), model_map(t)), "canonical_values"))


def model_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return N.model_correlations(N.percentile_scores(N.model_values(canonical(t))))


def evaluation_correlations_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which evaluations agree on the models they share."""
    t = Landing.shared(spark, folder)
    return N.evaluation_correlations(N.percentile_scores(N.model_values(canonical(t))))


def score_history_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return N.score_history(canonical(t), t.runs)


def name_collisions_job(spark: SparkSession, folder: str) -> DataFrame:
    return N.name_collisions(Landing.shared(spark, folder).metrics)


def model_scorecard_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    pct = N.percentile_scores(N.model_values(canonical(t)))
    runs_c = G.canonical_models(t.runs, t.model_aliases)
    return U.model_scorecard(runs_c, pct, model_map(t), t.instances)


def aggregate_instance_consistency_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return U.aggregate_instance_consistency(canonical(t), t.instances)


# Leaderboards.


def board_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Landing.shared(spark, folder).boards
    return BO.board_cells(b.inputs)


def board_models_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Landing.shared(spark, folder).boards
    return b.models.select("file_id", "row_idx", "model_id", "developer", "model_name")


def wide_board_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Landing.shared(spark, folder).boards
    return BO.wide_board_scores(b.inputs, b.cells, b.models).drop("position")


def percent_board_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Landing.shared(spark, folder).boards
    return BO.percent_board_scores(b.inputs, b.cells, b.models).drop("position")


def task_board_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return BO.task_board_scores(Landing.shared(spark, folder).boards.inputs)


def map_board_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Landing.shared(spark, folder).boards
    return BO.map_board_scores(b.inputs, b.models)


def summary_file_selection_job(spark: SparkSession, folder: str) -> DataFrame:
    return BO.summary_file_selection(Landing.shared(spark, folder).boards.inputs)


def summary_board_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    b = Landing.shared(spark, folder).boards
    return BO.summary_board_scores(b.inputs, BO.summary_file_selection(b.inputs))


def written_board_records(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every snapshot; the records are written as JSON lines next to the run's other outputs, with a report by board.

    Boards that cannot be parsed are reported and skipped; if no record at all converts, the job fails.
    """
    t = Landing(spark, folder)
    b = BoardRun(t)
    t.materialize(BO.conversion_report(b.status, b.records), "board_report")
    if b.records.isEmpty():
        raise ValueError("no leaderboard snapshot gave a record")
    b.records.select("line").write.text(f"{t.work_dir}/board_records_jsonl")
    return b.records


def ingest_boards_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every leaderboard snapshot to run records and write them."""
    return written_board_records(spark, folder).select("evaluation_id", "source_key", "file_id", "model_id", "result_count")


def board_record_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every leaderboard snapshot, write the records, and return their lines with what a reader finds in them."""
    return BO.record_fields(written_board_records(spark, folder))


def board_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """What each leaderboard snapshot changed."""
    b = Landing.shared(spark, folder).boards
    return BO.board_changes(b.inputs, b.scores, b.status)


def board_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return Landing.shared(spark, folder).boards.sample()


def board_sample_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    b = t.boards
    return BO.board_sample_report(t.board_sources, b.status, b.records, b.sample())


# Writing the serving tables.


def ingest_aggregates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse, reject, keep the last record per run id, and commit the run and metric tables to a store; rejects and counters are written beside it."""
    t = Landing(spark, folder)
    store = S.TableStore(spark, f"{t.work_dir}/store")
    winners = t.materialize(R.last_per_key(t.accepted_runs, ["evaluation_id"], R.arrival()), "winning_records")
    store.commit(
        {
            "evaluation_runs": R.extract_runs(R.with_record(winners)),
            "evaluation_metrics": R.explode_metrics(R.with_record(winners)),
        }
    )
    t.materialize(t.run_rejects, "run_rejects")
    t.materialize(R.aggregate_ingest_report(t.parsed_runs), "run_report")
    runs, metrics = store.read("evaluation_runs"), store.read("evaluation_metrics")
    return R.metric_counts(runs, metrics).select(
        "evaluation_id", "model_id", "source_name", "retrieved_timestamp", "metric_rows"
    )


def metric_versions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of the metric table and return it."""
    t = Landing(spark, folder)
    return t.materialize(R.metric_versions(t.accepted_runs), "metric_versions")


def build_serving_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load run lines and converted leaderboards in one order of arrival; every metric carries its source, model and typed times.

    Lines set aside, the status of each board and the counters of the load are written beside the store.
    """
    t = Landing(spark, folder)
    b = BoardRun(t)
    lines = t.run_lines.select("line_id", "file_path", "line_no", "batch", "landed_at", "line").unionByName(b.as_landed_lines())
    parsed = t.materialize(R.parse_run_lines(t.spread(lines)), "parsed_lines")
    winners = t.materialize(R.last_per_key(R.accepted_records(parsed), ["evaluation_id"], R.arrival()), "winning_records")
    runs = R.extract_runs(R.with_record(winners))
    store = S.TableStore(spark, f"{t.work_dir}/store")
    store.commit({
        "evaluation_runs": runs.join(D.run_timestamps(runs).drop("ingested_at").withColumnRenamed("evaluation_timestamp", "evaluated_at"), "evaluation_id"),
        "evaluation_metrics": R.metrics_with_times(R.with_record(winners)),
    })
    t.materialize(R.run_rejects(parsed), "rejects")
    t.materialize(BO.conversion_report(b.status, b.records), "board_report")
    t.materialize(R.aggregate_ingest_report(parsed), "load_report")
    return store.read("evaluation_metrics").select(
        "evaluation_id", "metric_index", "source_name", "model_id", "evaluation_name", "score",
        "retrieved_at", "evaluation_timestamp", "result_evaluation_timestamp", "ingested_at")


def ingest_instances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Link, validate or repair, keep the last row per key, and commit the instance table to a store; counters by file are written beside it."""
    t = Landing(spark, folder)
    store = S.TableStore(spark, f"{t.work_dir}/store")
    store.commit({"instance_evaluations": I.instance_table(t.linked_instances, t.sample_texts)})
    t.materialize(I.instance_ingest_report(t.linked_instances, t.links), "instance_report")
    return store.read("instance_evaluations").select(
        "evaluation_id", "sample_id", "result_join_id", "ingest_source_path", "evaluation_id_validation_status"
    )


def upsert_runs_by_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all landing batches to the run and metric tables, a folder and a switch of readers for each, and read the tables after the last."""
    t = Landing(spark, folder)
    log = S.BatchLog(spark, f"{t.work_dir}/run_log")
    S.append_runs(log, t.accepted_runs)
    runs, metrics = S.logged_runs(log)
    return R.metric_counts(runs, metrics).select("evaluation_id", F.col("ingest_batch").alias("winning_batch"), "metric_rows")


def upsert_instances_by_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all sample batches to the instance table likewise (links use all runs), and read the table after the last."""
    t = Landing(spark, folder)
    log = S.BatchLog(spark, f"{t.work_dir}/instance_log")
    log.append({"instance_evaluations": I.with_texts(I.kept_rows(t.linked_instances), t.sample_texts)})
    return I.last_wins_with_removals(log.read("instance_evaluations")).select(*I.KEY, F.col("batch").alias("winning_batch"))


def relink_instances_job(spark: SparkSession, folder: str) -> DataFrame:
    """Samples that landed before their run and now link to it; the instance table is committed with all links of today.

    The table is derived from all sample records again: a later run can also complete a sample that had no run id, or
    take away a link that was once unique.
    """
    t = Landing(spark, folder)
    store = S.TableStore(spark, f"{t.work_dir}/store")
    store.commit({"instance_evaluations": I.instance_table(t.linked_instances, t.sample_texts)})
    links_then = S.as_of_links(t.sample_lines, S.run_claim_intervals(t.accepted_runs))
    return S.relinked(store.read("instance_evaluations"), links_then)


def landing_quality_by_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return reports.landing_quality_by_batch(t.parsed_runs, t.parsed_samples, t.linked_instances)


# Content identity.


def dedupe_runs_job(spark: SparkSession, folder: str) -> DataFrame:
    return DD.dedupe_runs(Landing.shared(spark, folder).winning_runs)


def deduplicated_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load runs and samples with each run counted once: re-scraped copies are dropped and conflicting records set aside.

    Which run stands for each dropped copy, the rejects and the quarantined lines are written beside the store.
    """
    t = Landing(spark, folder)
    conflicts = quarantined(t)
    t.materialize(t.run_rejects, "run_rejects")
    stored = t.materialize(DD.first_records(t.accepted_runs), "stored_records")
    copies = t.materialize(DD.dedupe_runs(stored), "run_copies")
    claims = DD.claims_of_kept_runs(R.extract_runs(R.with_record(stored)), copies)
    kept = R.with_record(stored.join(copies.filter("kept"), "evaluation_id", "left_semi"))
    store = S.TableStore(spark, f"{t.work_dir}/store")
    store.commit({
        "evaluation_runs": R.extract_runs(kept),
        "evaluation_metrics": R.explode_metrics(kept),
        "instance_evaluations": I.instance_table(I.link_instances(t.instance_records, I.sample_file_links(t.sample_lines, claims)), t.sample_texts),
    })
    return DD.copy_report(*(store.read(name) for name in ("evaluation_runs", "evaluation_metrics", "instance_evaluations")), copies, conflicts)


def quarantine_conflicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine conflicting records."""
    return quarantined(Landing(spark, folder))


def quarantined(t: Landing) -> DataFrame:
    """Conflicting records; their raw lines are written aside in the run's work folder."""
    conflicts = t.materialize(DD.quarantine_conflicts(t.accepted_runs), "quarantine_index")
    t.accepted_runs.join(conflicts.select("line_id"), "line_id", "left_semi").select("line").write.text(
        f"{t.work_dir}/quarantined_lines"
    )
    return conflicts


def conform_records_job(spark: SparkSession, folder: str) -> DataFrame:
    return DD.conform_records(Landing.shared(spark, folder).accepted_runs)


# Export and verification.


def write_aggregate_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    return X.write_aggregate_lines(t.runs, f"{t.work_dir}/aggregate_lines")


def export_datastore_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    out = t.materialize(X.export_datastore(t.runs, t.instances, f"{t.work_dir}/datastore"), "export_index")
    return out.select("evaluation_id", "benchmark", "developer", "model", "sample_rows", "checksum")


def export_report_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing(spark, folder)
    out = t.materialize(X.export_datastore(t.runs, t.instances, f"{t.work_dir}/datastore"), "export_index")
    return X.export_report(out)


def datastore_round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored runs and samples as a datastore tree, read the tree back, ingest it again and
    compare the rebuilt tables with the originals run by run (the read-back sample files are also checked
    against the checksum and row count stamped on each run file)."""
    t = Landing(spark, folder)
    root = f"{t.work_dir}/datastore"
    t.materialize(X.export_datastore(t.runs, t.instances, root), "export_index")
    run_lines, sample_lines = DS.read_datastore(spark, root)
    back = Landing(
        spark,
        None,
        work_dir=f"{t.work_dir}/read_back",
        frames={
            "run_lines": t.materialize(run_lines, "read_run_lines"),
            "sample_lines": t.materialize(sample_lines, "read_sample_lines"),
        },
    )
    digests = X.sample_file_digests(back.sample_lines).unionByName(DS.empty_file_digests(back.runs, root))
    verified = X.verify_sample_files(back.runs, digests)
    return DS.round_trip_report(t.runs, t.metrics, t.instances, back.runs, back.metrics, back.instances, verified)


def verify_sample_files_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Landing.shared(spark, folder)
    return X.verify_sample_files(t.runs, X.sample_file_digests(t.sample_lines))


def cross_source_leaderboard_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard on the canonical evaluation reported by the most sources, over runs and converted boards."""
    t = Landing.shared(spark, folder)
    b = t.boards
    board_records = R.with_record(R.accepted_records(R.parse_run_lines(b.as_landed_lines())))
    board_runs = R.extract_runs(board_records).dropDuplicates(["evaluation_id"])  # repeated records count, their run joins once
    board_metrics = R.explode_metrics(board_records)
    cm_runs = canonical(t)
    cm_boards = G.canonical_metrics(board_metrics, board_runs, t.metric_registry)
    cm = cm_runs.unionByName(cm_boards)
    return N.cross_source_leaderboard(cm, model_map(t), busiest_canonical_name(cm))


def streamed_store(spark: SparkSession, folder: str) -> str:
    """Stream both landed tables through the continuous ingest until everything landed is processed; returns the store's folder."""
    root = Landing(spark, folder).work_dir
    q = ST.start_stream_ingest(spark, (folder, "run_lines.parquet"), (folder, "sample_lines.parquet"), f"{root}/stream_store", f"{root}/stream_checkpoint")
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"stream ingest failed: {q.exception()}")
    return f"{root}/stream_store"


def stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The winning record of each run after streaming all landed lines."""
    return ST.run_winners(streamed_store(spark, folder), spark)


def stream_ingest_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The metric table after streaming all landed lines, with the run line that each row comes from."""
    return ST.stored_table(spark, streamed_store(spark, folder), "evaluation_metrics").select(
        "evaluation_id", "metric_index", "evaluation_name", "evaluation_result_id", "name_join_id", "result_join_id", "lower_is_better", "score", "winning_line_id")


def stream_ingest_instances_job(spark: SparkSession, folder: str) -> DataFrame:
    """The instance table after streaming all landed lines."""
    return ST.stored_table(spark, streamed_store(spark, folder), "instance_evaluations").select(
        *I.KEY, "original_evaluation_id", "evaluation_id_validation_status", "evaluation_name", "model_id", "score", "is_correct", "ingest_source_path")
