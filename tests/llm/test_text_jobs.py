"""Corpus jobs on whole texts, against plain-Python versions and exact round trips. All texts here are made up."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scorelake.llm import minmax_dedup, quality_model, quality_rules, sentencepiece_codec, source_mixing, toxicity
from scorelake.llm.stages import table
from scorelake.session import written

ODD_TEXTS = [None, "", " \n\t ", "one", "a b c d e f g h " * 6, "x y z", "Same line\nSame line\n\nother #*|", "w" * 5000, " ".join(map(str, range(3000)))]


def documents(spark, texts, **more):
    rows = [(i, t, "en", "web") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {"n_words": F.lit("clashes"), "score": F.lit(7), "component_id": F.lit(-1), "n_chars": F.length("text").cast("long")} | more)


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_text_measures_equal_plain_python(spark):
    docs = documents(spark, ODD_TEXTS).select("doc_id", "text")
    for r in quality_rules.text_measures(docs, ["doc_id"]).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measured(ODD_TEXTS[r.doc_id])


def test_quality_rules_certify_a_cutoff_and_spare_good_texts(spark):
    good = [" ".join(f"w{i}x{j}" for j in range(30)) for i in range(900)]
    bad = [t.replace(" ", "## ") for t in good[:200]]
    docs = documents(spark, good + bad)
    labels = spark.range(1100).select(F.col("id").alias("doc_id"), (F.col("id") < 900).cast("int").alias("quality"))
    out = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert len(out) == 1100 and all(out[i].kept == (i < 900) for i in out)
    assert out[1000].broken_rules == ["symbols"]
    few = quality_rules.apply_quality_rules(docs, labels.where("doc_id % 20 = 0"))
    assert few.where("kept").count() == 1100  # too few labels to certify anything


def brute_components(texts, words):
    def items(t):
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", w)
        return {tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()

    sets, label = [items(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label, [len(s) for s in sets]


@pytest.mark.parametrize("run", [4, 5])
def test_near_duplicates_equal_brute_force(spark, run):
    rng = random.Random(3)
    base = [[f"w{rng.randrange(10**6)}" for _ in range(120)] for _ in range(6)]
    texts = list(ODD_TEXTS)
    for words in base:
        for _ in range(14):
            copy = list(words)
            for _ in range(rng.randrange(6)):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    texts += [texts[20].upper(), texts[20], "One"]
    want, sizes = brute_components(texts, run)
    got = {r.doc_id: r for r in minmax_dedup.near_duplicates(documents(spark, texts), words=run).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


@pytest.mark.parametrize("size", [5, 300, 5000])
def test_sets_are_compared_exactly(size):
    rng = np.random.default_rng(size)
    draw = lambda k: rng.integers(0, 2**63, k, dtype=np.uint64) * np.uint64(2)
    base = draw(size)
    sets = [np.unique(np.concatenate([base[k:], draw(k)])) for k in range(0, size // 2, max(size // 40, 1))]
    want = np.array([[100 * len(np.intersect1d(x, y)) >= 80 * len(np.union1d(x, y)) for y in sets] for x in sets])
    every = np.arange(len(sets))
    others = ~np.eye(len(sets), dtype=bool)
    assert (minmax_dedup.similar(sets, every, every, 80) == want)[others].all() and not want[0, -1] and (size == 5 or want[0, 1])


@pytest.mark.parametrize("limits", [(1000, 1_000_000), (3, 1_000_000), (1000, 900)])
def test_texts_left_apart_meet_their_whole_bucket(spark, monkeypatch, limits):
    monkeypatch.setattr(minmax_dedup, "SLICE", limits[0])
    monkeypatch.setattr(minmax_dedup, "VOLUME", limits[1])
    sets = {i: np.arange(k, k + 300, dtype=np.uint64) for i, k in enumerate([0, 0, 3, 6, 9, 30, 36, 60, 400, 410, 900])}
    component = {i: 0 if i < 5 else i for i in sets}
    members = spark.createDataFrame([(band, i, component[i], 300) for band in (7, 8) for i in sets if i + band != 18], "band long, id long, component long, n long")
    items = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in sets.items()], "id long, items binary")
    want = {(i, j) for i in sets for j in range(i) if component[i] != component[j] and 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    assert {(r.a, r.b) for r in minmax_dedup._apart(members, items, 80).collect()} == want and len(want) > 5


def test_documents_without_an_id_are_kept_and_hide_no_copies(spark):
    docs = documents(spark, ["one and the same text " * 9] * 4 + ["another text"]).withColumn("doc_id", F.when(F.col("doc_id") != 2, F.col("doc_id")))
    got = minmax_dedup.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in got if r.doc_id is not None) == [(0, 0, True), (1, 0, False), (3, 0, False), (4, 4, True)]
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in left) == [-1, 0, 4]


def test_near_duplicates_of_an_empty_table(spark):
    assert minmax_dedup.near_duplicates(documents(spark, ["x"]).where("false")).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_encoding_without_dropout_equals_the_library(vocabulary):
    from sentencepiece import SentencePieceProcessor

    with open(vocabulary, "rb") as f:
        codec = sentencepiece_codec.Codec(f.read())
    texts = [t for t in ODD_TEXTS if t] + ["日本語 𝔘 é\n\n\tx", "  two  spaces "]
    library = SentencePieceProcessor(model_file=vocabulary)
    assert [x.tolist() for x in codec.encode_all(texts)] == [library.encode(t) for t in texts]


def test_dropout_varies_the_cut_and_loses_nothing(spark, vocabulary):
    texts = [*ODD_TEXTS, "▁ is itself a character", "internationalisation of tokenisation " * 5]
    docs = documents(spark, texts)
    cut = lambda **o: {r.doc_id: r for r in sentencepiece_codec.encode_texts(docs, vocabulary, ["doc_id"], **o).collect()}
    one, again, other, plain = cut(seed=1), cut(seed=1), cut(seed=2), cut(dropout=0.0)
    assert one == again and all(r.lossless for r in [*one.values(), *other.values(), *plain.values()])
    last = len(texts) - 1
    assert one[last].pieces != other[last].pieces and one[last].n_pieces > plain[last].n_pieces
    encoded = sentencepiece_codec.encode_texts(docs, vocabulary, ["doc_id"])
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode_texts(encoded, vocabulary, ["doc_id"]).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_encoded_documents_keep_the_mixed_order(spark):
    docs = documents(spark, [f"text {i} " * (1 + i % 50) for i in range(3000)]).withColumn("source", F.when(F.col("doc_id") % 9 == 0, "rare").otherwise("web"))
    want = source_mixing.mix_sources(docs, size=F.length("text")).orderBy("mix_slot", "mix_place").select("doc_id", "source").collect()
    encoded = corpus_pipeline.encode(spark, written(corpus_pipeline.mix(spark, docs, ""), "mixed"), "")
    assert encoded.select("doc_id", "source").collect() == want
    assert written(encoded, "encoded").orderBy("mix_slot", "mix_place").select("doc_id", "source").collect() == want


def test_merging_side_by_side_equals_the_agenda(vocabulary):
    with open(vocabulary, "rb") as f:
        codec = sentencepiece_codec.Codec(f.read(), dropout=0.3, seed=5)
    units = [" tokenisation", " é日", "aaaaaaa", " ", " of", "𝔘b"]
    for first in range(0, 600, 6):
        keys = sentencepiece_codec._mixed(np.arange(first, first + 6, dtype=np.uint64))
        cuts = codec.merge_all(units, keys)[0]
        assert [x.tolist() for x in np.split(cuts.values, np.cumsum(cuts.sizes)[:-1])] == [codec.merge(u, int(k)) for u, k in zip(units, keys)]


def test_every_occurrence_of_a_word_draws_its_own_cut(vocabulary):
    with open(vocabulary, "rb") as f:
        codec = sentencepiece_codec.Codec(f.read(), dropout=0.1)
    text, n = " ".join(["internationalisation"] * 400), 400
    one, other = (codec.encode_all([text], [i])[0] for i in (1, 2))
    assert one.tolist() != other.tolist() and codec.decode(one) == codec.decode(other) == text
    words = "".join(f"/{codec.text[i].decode()}" for i in one).split("/ ")[1:]
    assert len(words) == n and len(set(words)) > 20
    assert one.tolist() == codec.encode_all(["x", text, "y"], [5, 1, 6])[1].tolist()
    assert one.tolist() == [p for k in codec.keys([1], np.array([n])) for p in codec.merge(" internationalisation", int(k))]


def test_toxicity_finds_forms_it_has_not_seen(spark):
    clean = [f"plain words number {i} stand here" for i in range(300)]
    toxic = [f"plain words number {i} grumblex{i} here" for i in range(100)]  # made-up insult with changing endings
    docs = documents(spark, clean + toxic + [None, "", "you grumblexzz", "plain " * 9000])
    labels = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") >= 300).cast("int").alias("toxic"))
    out = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels), ["doc_id", "lang"]).collect()}
    assert [i for i in out if out[i].toxic] == [*range(300, 400), 402]
    assert out[402].severity > out[0].severity == out[400].severity
    none = toxicity.fit_toxicity(docs, labels.where("toxic = 0"))
    assert toxicity.score_toxicity(docs, none, ["doc_id"]).where("toxic").count() == 0


def test_ordinal_thresholds_are_ordered_and_shared():
    x = np.repeat(np.arange(4.0), 50)[:, None]
    weights, thresholds = toxicity.fit_ordinal(x, np.repeat(np.arange(4), 50), np.ones(200))
    assert weights[0] > 0 and (np.diff(thresholds) > 0).all()
    strengths = toxicity.ToxicityModel({}, thresholds).above(x[::50, 0] * weights[0]).sum(1)
    assert np.abs(strengths - np.arange(4)).max() < 0.5


def test_factor_pairs_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    x, v, w = rng.normal(size=(5, 9)), rng.normal(size=(9, 3)) / 3, rng.normal(size=9)
    model = quality_model.QualityModel(np.zeros(1), np.ones(1), 0.1, w, v)
    slow = [0.1 + r @ w + sum(v[i] @ v[j] * r[i] * r[j] for i in range(9) for j in range(i)) for r in x]
    assert np.allclose(model.score(x), 1 / (1 + np.exp(-np.array(slow))))


def test_quality_on_held_out_labels(spark, small):
    docs, labels = table(spark, small, "documents"), table(spark, small, "labels")
    model = quality_model.fit_quality(docs, labels.where("doc_id % 3 != 0"))
    right = quality_model.score_quality(docs, model, ["doc_id"]).join(labels.where("doc_id % 3 = 0"), "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right >= 0.9
    odd = quality_model.score_quality(documents(spark, ODD_TEXTS), model, ["doc_id"]).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
