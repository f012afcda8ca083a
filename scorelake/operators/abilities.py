"""Accuracy that each model would have on a whole test, whichever of its questions it answered.

Every model has an ability and every question a difficulty; the chance of a right answer rises with ability less difficulty.
The fit takes the values under which the marks are likeliest, all drawn towards zero by a normal prior.

For given abilities, the best difficulty of a question follows from its own marks alone. So the questions stay in the
tasks, and only one number a model and test, its ability, is held outside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.ordering import with_ranks
from scorelake.operators.questions import TEST
from scorelake.operators.ratings import least_cost, summed_slopes
from scorelake.session import written


def chance(lead: np.ndarray) -> np.ndarray:
    """Chance of a right answer for an ability that exceeds the difficulty by ``lead``."""
    return 0.5 + 0.5 * np.tanh(lead / 2)


def difficulties(ability: np.ndarray, mark: np.ndarray, question: np.ndarray, questions: int) -> np.ndarray:
    """The best difficulty of each question, from the abilities and marks of those who answered it.

    Newton's steps, halved into the interval that is known to hold the answer where they leave it.
    """
    high = np.bincount(question, minlength=questions).astype(float)
    low, at = -high, np.zeros(questions)
    for _ in range(100):
        p = chance(ability - at[question])
        slope = at + np.bincount(question, mark - p, questions)
        low, high = np.where(slope < 0, at, low), np.where(slope > 0, at, high)
        new = at - slope / (1 + np.bincount(question, p * (1 - p), questions))
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        moved, at = np.abs(new - at).max(initial=0), new
        if moved < 1e-12:
            break
    return at


def _answers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Taker, mark and question (its row in the batch) of every answer."""
    takers = batch.column("takers")
    return takers.flatten().to_numpy(), batch.column("marks").flatten().to_numpy(), np.repeat(np.arange(len(takers)), takers.value_lengths().to_numpy())


def slopes(answers: DataFrame, abilities: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The cost of the abilities, each question at its best difficulty, with slope and curvature for each ability."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taker, mark, question = _answers(batch)
            hard = difficulties(abilities[taker], mark, question, batch.num_rows)
            lead = abilities[taker] - hard[question]
            p = chance(lead)
            bend = p * (1 - p)
            shared = bend / (1 + np.bincount(question, bend, batch.num_rows))[question]  # what the difficulty gives way
            cost = (mark * np.logaddexp(0, -lead) + (1 - mark) * np.logaddexp(0, lead)).sum() + hard @ hard / 2
            number, place = np.unique(taker, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "number": np.append(number, -1), "slope": np.append(np.bincount(place, p - mark), 0.0),
                "curve": np.append(np.bincount(place, bend * (1 - shared)), 0.0), "cost": np.append(np.zeros(len(number)), cost)})

    return summed_slopes(answers.select("takers", "marks").mapInArrow(add_up, "number long, slope double, curve double, cost double"), abilities)


def expected_marks(answers: DataFrame, abilities: np.ndarray, cells: int = 1 << 20) -> DataFrame:
    """Per taker, the mean chance of a right answer over all questions of the test: (number, fair_accuracy)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            taker, mark, question = _answers(batch)
            hard = difficulties(abilities[taker], mark, question, batch.num_rows)
            first, size = batch.column("first").to_numpy(), batch.column("size").to_numpy()
            for start in np.unique(first):
                of_test = hard[first == start]
                numbers = np.arange(start, start + size[first == start][0])
                step = max(1, cells // len(numbers))
                total = sum(chance(abilities[numbers][:, None] - of_test[i:i + step]).sum(1) for i in range(0, len(of_test), step))
                yield pa.RecordBatch.from_pydict({"number": numbers, "total": total, "questions": np.full(len(numbers), len(of_test))})

    sums = answers.mapInArrow(add_up, "number long, total double, questions long")
    return sums.groupBy("number").agg((F.sum("total") / F.sum("questions")).alias("fair_accuracy"))


def answers_by_question(marks: DataFrame, takers: DataFrame) -> DataFrame:
    """Per question, who answered it and with what mark, beside the range of numbers of the test's takers.

    The questions of a test lie together in as few files as its size allows. So each taker's sums come from few tasks, and
    a step of the fit moves little more than one row a taker.
    """
    tests = takers.groupBy(*TEST).agg(F.min("number").alias("first"), F.count("*").alias("size"))
    answered = marks.join(takers.select(*TEST, "model_id", "number"), [*TEST, "model_id"]).groupBy(*TEST, "sample_id").agg(F.collect_list(F.struct("number", "mark")).alias("a"))
    parts = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return written(answered.join(tests, TEST).repartitionByRange(parts, "first", "sample_id").select(
        "first", "size", F.col("a.number").alias("takers"), F.col("a.mark").alias("marks")), "answers")


def fair_accuracy(marks: DataFrame) -> DataFrame:
    """Per test and model: questions answered, mean mark on them, and the mean mark expected on all questions of the test.

    ``marks`` are those of ``question_marks``. Models of one test are numbered in a row, so a test is a range of numbers.
    """
    takers = marks.groupBy(*TEST, "model_id").agg(F.count("*").alias("questions"), F.avg("mark").alias("accuracy"))
    takers = written(with_ranks(takers.withColumn("taker", F.struct(*TEST, "model_id")), [], "taker").select(
        *TEST, "model_id", "questions", "accuracy", F.col("rows_below").alias("number")), "test-takers")
    answers = answers_by_question(marks, takers)
    abilities = least_cost(lambda a: slopes(answers, a), takers.count())
    return takers.join(expected_marks(answers, abilities), "number").select(*TEST, "model_id", "questions", "accuracy", "fair_accuracy")
