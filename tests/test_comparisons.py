"""Pairs of models compared with a loop over questions. The marks are made up."""

import itertools
import math
import random

import pytest

from scorelake.operators.comparisons import answers_in_blocks, compare_models, question_wins

SCHEMA = "benchmark string, name_join_id string, sample_id string, model_id string, mark double"


@pytest.mark.parametrize("blocks", [(256, 4096), (3, 5)])
def test_pairs_match_plain_version(spark, blocks):
    rng = random.Random(2)
    marks = {(t, q, m): rng.choice([0.0, 0.5, 1.0, float(m > 4)]) for t in "ab" for q in range(25) for m in range(9) if rng.random() < 0.6}
    marks |= {("c", 0, 0): 1.0, ("c", 1, 1): 1.0}  # no common question
    want = {}
    for test in "abc":
        pairs = {}
        for a, b in itertools.combinations(range(9), 2):
            both = [(marks[test, q, a], marks[test, q, b]) for q in range(25) if (test, q, a) in marks and (test, q, b) in marks]
            if both:
                wins = sum(x > y for x, y in both), sum(x < y for x, y in both)
                n = sum(wins)
                p = min(1, 2 * sum(math.comb(n, i) for i in range(min(wins) + 1)) / 2**n)
                pairs[a, b] = (*wins, len(both) - n, p)
        ps = [p for *_, p in pairs.values()]
        for (a, b), (*counts, p) in pairs.items():
            adjusted = min(x * len(ps) / sum(y <= x for y in ps) for x in ps if x >= p)
            want[test, f"m{a}", f"m{b}"] = (*counts, pytest.approx(p), pytest.approx(adjusted))
    df = spark.createDataFrame([(t, "name:n", str(q), f"m{m}", x) for (t, q, m), x in marks.items()], SCHEMA)
    got = {(r.benchmark, r.model_a, r.model_b): tuple(r)[4:] for r in compare_models(question_wins(df, *blocks)).collect()}
    assert got == want


def test_each_test_has_blocks_of_its_own_size(spark):
    sizes = {"wide": (40, 3), "long": (2, 90), "small": (4, 5), "one model": (1, 50)}
    marks = [(t, "n", f"q{q}", f"m{m}", 1.0) for t, (models, questions) in sizes.items() for m in range(models) for q in range(questions)]
    groups = {}
    for r in answers_in_blocks(spark.createDataFrame(marks, SCHEMA), 10, 30).collect():
        groups.setdefault(r.benchmark, {}).setdefault((r.low, r.high, r.part), []).append(r.model_id)
    assert {t: len({part for _, _, part in g}) for t, g in groups.items()} == {"wide": 1, "long": 3, "small": 1}
    assert {t: len({high for _, high, _ in g}) for t, g in groups.items()} == {"wide": 4, "long": 1, "small": 1}
    assert all(len(set(models)) == len(models) for g in groups.values() for models in g.values())  # a row a model, not one a mark


def test_no_marks(spark):
    assert compare_models(question_wins(spark.createDataFrame([], SCHEMA))).count() == 0
