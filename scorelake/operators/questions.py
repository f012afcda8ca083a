"""Test questions behind the reported scores: how hard they are, and which samples stand behind a metric."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.functions import variant as V
from scorelake.operators import instances as I
from scorelake.sources.export import benchmark_of

TEST = ["benchmark", "name_join_id"]
NO_DIFFERENCE = 1e-9


def trusted(instances: DataFrame) -> DataFrame:
    return instances.filter(F.col("evaluation_id_validation_status").isin(*I.TRUSTED_STATUSES))


def question_marks(instances: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each model's mark on each question of a test: the share of its trusted samples there that are correct.

    ``by`` names further columns, such as evaluation_id for a mark in each run.
    """
    rows = trusted(instances).filter(F.col("is_correct").isNotNull()).withColumn("benchmark", benchmark_of(F.col("evaluation_id")))
    return rows.groupBy(*TEST, "sample_id", "model_id", *(by or [])).agg(F.avg(F.col("is_correct").cast("double")).alias("mark"))


def question_regressions(marks: DataFrame, times: DataFrame) -> DataFrame:
    """Questions that a model answered worse or better than in its latest earlier run with a mark on them.

    ``marks`` has a mark for each run, ``times`` the typed times of runs. A run counts by its evaluation time, else by the time it was retrieved.
    """
    dated = times.select("evaluation_id", F.coalesce("evaluation_timestamp", "retrieved_at").alias("_at")).filter(F.col("_at").isNotNull())
    earlier = Window.partitionBy(*TEST, "sample_id", "model_id").orderBy("_at", "evaluation_id")
    before = F.lag(F.struct("evaluation_id", "mark")).over(earlier)
    rows = marks.join(dated, "evaluation_id").withColumn("_before", before).filter(F.col("mark") != F.col("_before.mark"))
    return rows.select(
        "evaluation_id", "name_join_id", "sample_id", "model_id", F.col("_before.evaluation_id").alias("previous_evaluation_id"),
        F.when(F.col("mark") < F.col("_before.mark"), "worse").otherwise("better").alias("change"),
        F.col("_before.mark").alias("old_mark"), F.col("mark").alias("new_mark"),
    )


def item_difficulty(marks: DataFrame) -> DataFrame:
    """Per question: models, their mean mark, and how well the mark goes with a model's mean mark on the test's other questions.

    The mean without the question at hand comes from the model's total, so no question meets another. The correlation
    is NULL for fewer than three models with other questions, and where marks or means do not vary.
    """
    totals = marks.groupBy(*TEST, "model_id").agg(F.sum("mark").alias("_sum"), F.count("*").alias("_n"))
    others = F.try_divide(F.col("_sum") - F.col("mark"), F.col("_n") - 1)
    rows = marks.join(totals, [*TEST, "model_id"]).withColumn("_others", others)
    known = F.col("_others").isNotNull()
    compared = F.when(known, F.col("mark"))
    varies = lambda c: F.max(c) - F.min(c) >= NO_DIFFERENCE
    correlation = F.try_divide(F.covar_pop(compared, F.col("_others")), F.stddev_pop(compared) * F.stddev_pop("_others"))
    discrimination = F.when((F.count("_others") >= 3) & varies(compared) & varies(F.col("_others")), correlation)
    return rows.groupBy(*TEST, "sample_id").agg(F.count("*").alias("models"), F.avg("mark").alias("accuracy"), discrimination.alias("discrimination"))


def metric_drilldown(metrics: DataFrame, instances: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """The trusted samples behind each metric, with question and response.

    A sample goes with the metrics of its run that share its result id, else with those that share its name. `candidates`
    counts them; each gives a row. Samples of a run have few different result ids and names, so these are matched first.
    ``texts`` has the lines of the samples as (line_id, raw_json), if ``instances`` lacks them.
    """
    gathered = lambda key, name: metrics.filter(F.col(key) != "").groupBy("evaluation_id", key).agg(F.collect_list("metric_index").alias(name))
    samples = trusted(instances)
    labels = ["evaluation_id", "evaluation_result_id", "name_join_id"]
    matched = samples.select(*labels).distinct().join(gathered("evaluation_result_id", "_by_id"), labels[:2], "left").join(
        gathered("name_join_id", "_by_name"), ["evaluation_id", "name_join_id"], "left")
    matched = matched.withColumn("_found", F.coalesce("_by_id", "_by_name")).filter(F.col("_found").isNotNull()).withColumnsRenamed({c: f"_{c}" for c in labels})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in labels]
    found = samples.join(matched, same)
    if texts is not None:
        found = found.join(texts, "line_id")
    found = found.withColumn("_v", V.parse(F.col("raw_json")))
    answer = V.get(F.col("_v"), "$.output.raw")
    texts = F.try_variant_get(answer, "$", "array<variant>")
    response = F.when(V.is_string(answer), F.array(V.string_or_null(answer))).when(F.forall(texts, V.is_string), F.transform(texts, V.string_or_null))
    return found.select(
        "evaluation_id", F.explode("_found").alias("metric_index"), "sample_id", "result_join_id",
        F.when(F.col("_by_id").isNotNull(), "result_id").otherwise("name").alias("matched_by"), F.size("_found").cast("bigint").alias("candidates"),
        "score", "is_correct", V.string_or_null(V.get(F.col("_v"), "$.input.raw")).alias("question"), response.alias("response"),
    )
