"""Phrase fingerprints: compared with a plain parse, and estimates with true shares of phrases."""

import random

from pyspark.sql import functions as F

from scorelake.llm.phrase_fingerprint import fingerprint, fingerprint_texts, likeness, phrases, words


def by_lists(found):
    """Phrases as tuples of words, each found by trying all lengths from the place reached."""
    known, at = set(), 0
    while at < len(found):
        length = next((n for n in range(1, len(found) - at + 1) if tuple(found[at:at + n]) not in known), None)
        if length is None:
            break
        known.add(tuple(found[at:at + length]))
        at += length
    return known


def made_up_text(seed, length):
    rng = random.Random(seed)
    return " ".join(rng.choice("red green blue one two three four five six seven".split()) + str(rng.randrange(9)) for _ in range(length))


def test_phrases():
    for text in ("", " \n ", "a", "a a a a a a", "to be or not to be or not to be", made_up_text(1, 500)):
        assert {tuple(p.split()) for p in phrases(text)} == by_lists(text.split())
    assert words("ab " + "永" * 30) == ["ab", "永" * 8, "永" * 8, "永" * 8, "永" * 6]


def test_likeness_near_true_share(spark):
    base = made_up_text(2, 3000)
    texts = [base, made_up_text(3, 600) + base, base[:9000] + made_up_text(4, 1500), made_up_text(5, 3000), "few words", "", None, " ", base, "x" * 500_000]
    pairs = [(i, j, a, b) for i, a in enumerate(texts) for j, b in enumerate(texts)]
    docs = spark.createDataFrame(pairs, "i int, j int, one string, fingerprint string")
    made = fingerprint_texts(docs, ["i", "j", "fingerprint"], {"fingerprint": "one", "other": "fingerprint"})
    rows = made.withColumn("near", likeness(F.col("fingerprint"), F.col("other"))).collect()
    assert len(rows) == len(pairs)
    for row in rows:
        a, b = phrases(texts[row.i] or ""), phrases(texts[row.j] or "")
        share = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(row.near - share) < 0.13 and (a != b or row.near == 1.0)
        assert row.fingerprint == fingerprint(texts[row.i] or "")


def test_empty_table(spark):
    made = fingerprint_texts(spark.createDataFrame([], "doc_id long, text string"), ["doc_id"])
    assert made.columns == ["doc_id", "fingerprint"] and made.count() == 0
