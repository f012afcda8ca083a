"""Accuracy on whole tests, compared with Newton's method on dense matrices. The marks are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.operators.abilities import answers_by_question, fair_accuracy

SCHEMA = "benchmark string, name_join_id string, sample_id string, model_id string, mark double"


def plain_fit(marks):
    """Expected mean mark of each model over all questions of one test, from {(question, model): mark}."""
    questions, models = sorted({q for q, _ in marks}), sorted({m for _, m in marks})
    y, seen = np.zeros((2, len(models), len(questions)))
    for (q, m), mark in marks.items():
        y[models.index(m), questions.index(q)], seen[models.index(m), questions.index(q)] = mark, 1
    x, k = np.zeros(len(models) + len(questions)), len(models)
    for _ in range(60):
        p = 1 / (1 + np.exp(x[k:] - x[:k, None]))
        miss, bend = seen * (p - y), seen * p * (1 - p)
        slope = x + np.concatenate([miss.sum(1), -miss.sum(0)])
        curve = np.eye(len(x)) + np.diag(np.concatenate([bend.sum(1), bend.sum(0)]))
        curve[:k, k:] -= bend
        curve[k:, :k] -= bend.T
        x = x - np.linalg.solve(curve, slope)
    assert abs(slope).max() < 1e-9
    return dict(zip(models, (1 / (1 + np.exp(x[k:] - x[:k, None]))).mean(1)))


def test_matches_the_plain_optimum(spark):
    rng = random.Random(6)
    tests = {t: {(f"q{q}", f"m{m}"): rng.choice([0.5, float(rng.random() < 0.1 + m / 12)]) for q in range(30) for m in range(n) if rng.random() < 0.5} for t, n in (("a", 9), ("b", 3))}
    tests["all right"] = {(f"q{q}", "one"): 1.0 for q in range(40)}
    tests["apart"] = {("q1", "x"): 1.0, ("q2", "y"): 0.0}  # no common question
    tests["easy and hard"] = {(f"q{q}", m): float(q < 10 or (m == "strong" and q < 16)) for q in range(20) for m in ("strong", "weak", "third")} | {(f"q{q}", "easy only"): 1.0 for q in range(9)}
    rows = [(t, "name", q, m, mark) for t, marks in tests.items() for (q, m), mark in marks.items()]
    got = {(r.benchmark, r.model_id): r for r in fair_accuracy(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    want = {(t, m): fair for t, marks in tests.items() for m, fair in plain_fit(marks).items()}
    assert {k: r.fair_accuracy for k, r in got.items()} == pytest.approx(want, abs=1e-7)
    for (t, m), r in got.items():
        mine = [mark for (_, model), mark in tests[t].items() if model == m]
        assert (r.questions, r.accuracy) == (len(mine), pytest.approx(sum(mine) / len(mine)))
    assert got["easy and hard", "easy only"].accuracy == 1.0 > got["easy and hard", "easy only"].fair_accuracy


def test_questions_of_a_test_lie_together(spark):
    tests, questions = 12, 40
    marks = spark.createDataFrame([(f"t{t}", "n", f"q{q}", "m", 1.0) for t in range(tests) for q in range(questions)], SCHEMA)
    takers = spark.createDataFrame([(f"t{t}", "n", "m", t) for t in range(tests)], "benchmark string, name_join_id string, model_id string, number long")
    answers = answers_by_question(marks, takers).select("first", F.input_file_name().alias("file"))
    assert answers.count() == tests * questions
    files = answers.select("file").distinct().count()
    assert 1 < files and answers.distinct().count() < tests + files


def test_no_marks(spark):
    assert fair_accuracy(spark.createDataFrame([], SCHEMA)).count() == 0
