"""Corpus jobs on repeated ids, broken JSON, odd vectors and graded labels. All rows are made up."""

import base64

import numpy as np
from pyspark.sql import functions as F

from scorelake.llm import tool_calls, toxicity, vector_dedup, warc


def test_a_repeated_page_id_keeps_both_payloads(spark):
    pages = spark.createDataFrame([(5, "u", "A"), (5, "u", "B"), (9, "u", "A"), (7, "u", "B"), (7, "u", "B")], "page_id long, url string, html string")
    got = sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect())
    digest = {r.html: r.d for r in pages.select("html", F.sha1("html").alias("d")).collect()}
    of = lambda text: base64.b32encode(bytes.fromhex(digest[text])).decode()
    assert got == sorted([(5, of("A"), "revisit", 9), (5, of("B"), "revisit", 7), (9, of("A"), "response", None), (7, of("B"), "response", None), (7, of("B"), "response", None)])


def test_arguments_must_be_one_json_value(spark):
    texts = ['{"x": 1}', '{"x": 1} trailing', '{"x": 1}{"x": 2}', '{"x": 1', "null", None]
    calls = spark.createDataFrame([(1, i, str(i), "f", t, None) for i, t in enumerate(texts)], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = calls.select("conv_id", "turn", "call_id", F.lit("done").alias("content"))
    schemas = spark.createDataFrame([("f", "x", "integer", True)], "name string, parameter string, type string, required boolean")
    got = {r.call_id: r.status for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert got == {"0": "ok"} | {str(i): "invalid_json" for i in range(1, 6)}
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), schemas).count() == 0


def test_vectors_without_id_or_of_another_length_have_no_links(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (None, [1.0, 0.0]), (3, [1.0, 0.0, 0.0]), (4, None), (5, [1.0, 0.01]), (6, [])]
    schema = "vec_id long, embedding array<double>, component_id string"
    got = vector_dedup.near_duplicate_vectors(spark.createDataFrame([(*r, "clashes") for r in rows], schema)).collect()
    links = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got}
    assert links == {1: (2, 1, True), 2: (2, 1, False), 5: (2, 1, False), None: (0, None, True), 3: (0, 3, True), 4: (0, 4, True), 6: (0, 6, True)}
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0


def test_the_strongest_features_are_kept():
    texts = [np.array([1, 2, 3]), np.array([2, 3]), np.array([2, 3]), np.array([2, 3]), np.array([3]), np.array([3])] * 20 + [np.array([9])] * 900
    toxic = np.arange(len(texts)) < 120
    assert toxicity.standing_out(texts, toxic, 10).tolist() == [1, 2, 3]
    assert toxicity.standing_out(texts, toxic, 1).tolist() == [3]


def test_graded_labels(spark):
    words = ["calm", "rude", "nasty", "vile"]
    texts = [(i, f"plain text {i} with {words[i % 4]} words", i % 4) for i in range(800)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"), top=3)
    got = toxicity.score_toxicity(docs.select("doc_id", "text"), model, ["doc_id"]).collect()
    assert np.mean([r.grade == r.doc_id % 4 for r in got]) > 0.95 and all(r.toxic == (r.doc_id % 4 > 0) for r in got)
