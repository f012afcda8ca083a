"""Which of two models is better on a test, judged question by question with an exact sign test."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorelake.operators.questions import TEST


@lru_cache(maxsize=1000)
def luck(tosses: int) -> np.ndarray:
    """For k = 0, 1, ...: twice the chance of at most k heads in this many tosses of a fair coin, at most 1."""
    ways, tail, found = 1, 0, []
    for k in range(tosses // 2 + 1):
        tail += ways
        found.append(min(1.0, 2 * tail / (1 << tosses)))
        ways = ways * (tosses - k) // (k + 1)
    return np.array(found)


def answers_in_blocks(marks: DataFrame, models_per_block: int, questions_per_block: int) -> DataFrame:
    """The answers of each model to a block of questions, one row for each block of models that they are compared with.

    Models and questions of a test are hashed into as many blocks as that test needs. Tests with one model have no pairs and no rows.
    """
    blocks = lambda column, size: F.ceil(F.count_distinct(column) / size)
    sizes = marks.groupBy(*TEST).agg(
        F.count_distinct("model_id").alias("_models"), blocks("model_id", models_per_block).alias("_blocks"), blocks("sample_id", questions_per_block).alias("_parts"))
    own, part = F.pmod(F.xxhash64("model_id"), "_blocks"), F.pmod(F.xxhash64("sample_id"), "_parts")
    rows = marks.join(sizes.where("_models > 1"), TEST).groupBy(*TEST, "model_id", "_blocks", own.alias("own"), part.alias("part")).agg(F.collect_list(F.struct("sample_id", "mark")).alias("_a"))
    sent = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    return sent.select(
        *TEST, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "part", "own", "model_id",
        F.col("_a.sample_id").alias("questions"), F.col("_a.mark").alias("marks"))


def question_wins(marks: DataFrame, models_per_block: int = 256, questions_per_block: int = 4096) -> DataFrame:
    """Questions won by either model and ties, for each pair of models with a common question in a test.

    A task compares the models of two blocks on one block of questions, so a question that most models answered makes no row
    for each pair, and a task holds one matrix of marks of bounded size.
    """
    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("model_id")
        names, block = rows["model_id"].combine_chunks(), rows["own"].to_numpy()
        question = pc.list_flatten(rows["questions"]).combine_chunks().dictionary_encode()
        x = np.full((len(names), len(question.dictionary)), np.nan)
        x[np.repeat(np.arange(len(names)), pc.list_value_length(rows["questions"]).to_numpy()), question.indices.to_numpy()] = pc.list_flatten(rows["marks"]).to_numpy()
        x = x[:, (~np.isnan(x)).sum(0) > 1]  # a question with one answer decides nothing
        number = lambda found: found.astype("float32")  # exact for counts of a block
        higher = np.zeros((len(x), len(x)))
        for mark in np.unique(x[~np.isnan(x)])[1:]:
            given = x[:, (x == mark).any(0)]
            higher += number(given == mark) @ number(given < mark).T
        both = number(~np.isnan(x)) @ number(~np.isnan(x)).T
        a, b = np.nonzero(np.triu(both, 1))
        if rows["low"][0] != rows["high"][0]:
            a, b = (side[block[a] != block[b]] for side in (a, b))
        won, lost = higher[a, b], higher[b, a]
        counts = [pa.array(c.astype("int64")) for c in (won, lost, both[a, b] - won - lost)]
        return pa.table([*(pa.repeat(rows[c][0], len(a)) for c in TEST), names.take(pa.array(a)), names.take(pa.array(b)), *counts], names=columns)

    columns = [*TEST, "model_a", "model_b", "wins_a", "wins_b", "ties"]
    schema = "benchmark string, name_join_id string, model_a string, model_b string, wins_a long, wins_b long, ties long"
    group = [*TEST, "low", "high", "part"]
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # by number, as the work is large for its bytes
    counts = answers_in_blocks(marks, models_per_block, questions_per_block).repartition(tasks, *group).groupBy(*group).applyInArrow(compare, schema)
    return counts.groupBy(*TEST, "model_a", "model_b").agg(*[F.sum(c).alias(c) for c in ("wins_a", "wins_b", "ties")])


def compare_models(wins: DataFrame) -> DataFrame:
    """The pairs of ``question_wins`` with the chance that the difference is luck, also corrected for all pairs of the test.

    The correction bounds the share of false findings (Benjamini and Hochberg). It is worked out once for each distinct
    chance of a test, of which there are few, as they come from counts.
    """
    @F.pandas_udf("double")
    def chance(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([luck(n)[k] for n, k in zip((a + b).tolist(), np.minimum(a, b).tolist())], dtype=float)

    pairs = wins.withColumn("p_value", chance("wins_a", "wins_b"))
    levels = pairs.groupBy(*TEST, "p_value").count()
    test = Window.partitionBy(*TEST)
    up = test.orderBy("p_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = test.orderBy(F.desc("p_value")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = levels.withColumn("_at", F.col("p_value") * F.sum("count").over(test) / F.sum("count").over(up))
    return pairs.join(levels.select(*TEST, "p_value", F.min("_at").over(down).alias("adjusted_p")), [*TEST, "p_value"]).select(*wins.columns, "p_value", "adjusted_p")
