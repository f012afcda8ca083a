"""Corpus jobs on pages, chats, vectors and sources. All rows here are made up."""

import io
import gzip
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorelake.llm import source_mixing, tool_calls, url_filter, vector_dedup, warc
from scorelake.llm.components import connected_components


@pytest.mark.parametrize("weights", [[1 / (i + 1) for i in range(5000)], [0.6, 0.3, 0.07, 0.03 - 1e-5, 1e-5], [1.0] * 7, [2.0**-i for i in range(30)], [3.0]])
def test_every_source_stays_less_than_a_block_from_its_exact_share(spark, weights):
    slots, total = 60_000, sum(weights)
    plan = source_mixing.pairings(spark.createDataFrame([(str(i), w) for i, w in enumerate(weights)], "source string, weight double"))
    blocks = plan.select("source", "splits", F.explode(F.sequence(F.lit(0), F.ceil(F.lit(slots) * F.element_at(F.lit(weights), F.col("source").cast("int") + 1) / total).cast("int") + 2)).alias("i"))
    rows = blocks.select(F.col("source").cast("int").alias("source"), "i", source_mixing.slot_of(F.col("i"), F.col("splits")).alias("slot")).where(F.col("slot") < slots).toPandas()
    assert sorted(rows["slot"]) == list(range(slots))
    share = np.array(weights)[rows["source"]] / total
    behind, ahead = share * rows["slot"] - rows["i"], rows["i"] + 1 - share * (rows["slot"] + 1)
    assert max(behind.max(), ahead.max()) < 2  # slots of half a block


def test_weights_must_be_positive(spark):
    for weight in (0.0, -1.0, None):
        with pytest.raises(Exception, match="must be positive"):
            source_mixing.pairings(spark.createDataFrame([("a", 1.0), ("b", weight)], "source string, weight double")).count()


def test_mixing_places_every_row_once_in_proportion(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 3000, "big").when(F.col("id") < 3990, "small").alias("source"), F.lit(1).alias("size"), F.lit("clashes").alias("splits"), F.lit(0).alias("part"))
    docs = docs.unionAll(docs.where("doc_id = 7"))
    shares = {"big": 0.5, "small": 0.49, "": 0.01}
    weights = spark.createDataFrame(list(shares.items()), "source string, weight double")
    mixed = source_mixing.mix_sources(docs, weights, block_size=10)
    assert mixed.select(docs.columns).exceptAll(docs).isEmpty() and mixed.count() == 4001
    order = [r.source or "" for r in mixed.orderBy("mix_slot", "mix_place").where("mix_slot < 390").collect()]
    for n in range(0, len(order) + 1, 5):
        assert all(abs(order[:n].count(s) - w * n) < 10 for s, w in shares.items())
    assert source_mixing.mixed_order(docs, weights=weights).columns == docs.columns
    assert source_mixing.mix_sources(docs.where("false")).count() == 0
    with pytest.raises(Exception, match="no weight"):
        source_mixing.mix_sources(docs, weights.where("source != 'big'")).collect()


def fits(pattern, text, at):
    """Whether a URL pattern matches a stretch of the text that begins there, tried sign by sign."""
    if pattern in ("", "|"):
        return not pattern or at == len(text)
    sign, rest = pattern[0], pattern[1:]
    if sign == "*":
        return any(fits(rest, text, i) for i in range(at, len(text) + 1))
    here = text[at:at + 1]
    border = bool(here) and not (here.isascii() and here.isalnum())
    if sign == "^":
        return border and fits(rest, text, at + 1) or at in (0, len(text)) and fits(rest, text, at)
    return here == sign and fits(rest, text, at + 1)


def deciding_pattern(host, path, patterns):
    text = host + path.lower()
    heads = [0] + [i + 1 for i, c in enumerate(host) if c == "."]
    hits = [p for p in patterns if (any(fits(p[2:], text, i) for i in heads) if p.startswith("||") else any(fits(p, text, i) for i in range(len(text) + 1)))]
    return min(hits, key=lambda p: (-len(p), p), default=None)


def test_url_rules_by_rarest_word_equal_trying_all(spark):
    draw = random.Random(3)
    parts = ["free", "bets", "casino", "adult", "education", "wiki", "tag", "page", "ads", "track", "a", "PHP", "wp-login", "zip", "é", "pills", "cheap", "tag/x", "wiki/a-poker", "seo-farm"]
    made = ["http://" + "".join(draw.choice(parts).replace("/", ".") + draw.choice(["-", ".", ""]) for _ in range(2)) + "org/"
            + "".join(draw.choice(parts) + draw.choice(["/", "-", ".", ""]) for _ in range(draw.randrange(5))) for _ in range(800)]
    urls = made + ["http://x.org/é/" + "a" * 900, "http://x.org/play-POKER#top", "http://x.org/pokerface", "", None, made[0]]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clashes"))
    verdicts = {r.name: r.verdict for r in url_filter.PATTERN_RULES}
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert len(got) == len(urls) and len({r.pattern for r in got.values()}) > 10
    for i, u in enumerate(urls):
        want = deciding_pattern(*url_filter.split_url(u), verdicts)
        assert (got[i].pattern, got[i].verdict, got[i].rule) == (want, verdicts.get(want, "allow"), None), u


def test_host_rules_go_before_patterns(spark):
    urls = ["http://WWW.Example.com/en/x?casino", "https://example.com/en/", "http://a.example.com/en/poker", "http://x.net/fr/1", "http://notexample.com/en/", "http://x.com", "nothing"]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in got] == ["www.example.com/en/", "example.com/en/", "example.com/en/", "net/fr/", "com/", None, None]
    assert [r.verdict for r in got] == ["allow", "block", "block", "block", "allow", "allow", "allow"]


def test_url_rules_are_read_from_a_table(spark):
    table = spark.createDataFrame([("||shop^*^sale^", "block"), ("/sale/{news,press}/", "allow"), (None, "block")], "pattern string, verdict string")
    urls = ["http://a.shop.org/x/sale", "http://shop.org/sale/press/1", "http://workshop.org/sale", "http://shop.org/wholesale"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.filter_urls(pages, url_filter.read_rules(table)).orderBy("page_id").collect()
    assert [r.pattern for r in got] == ["||shop^*^sale^", "||shop^*^sale^", None, None]
    assert url_filter.filter_urls(pages.limit(0), []).count() == 0
    with pytest.raises(ValueError, match="without a word"):
        url_filter.filter_urls(pages, url_filter.pattern_rules("sale"))
    with pytest.raises(ValueError, match="more than 1 rules"):
        url_filter.read_rules(table, most=1)
    with pytest.raises(ValueError, match="maybe"):
        url_filter.read_rules(table.withColumn("verdict", F.lit("maybe")))


def test_tool_calls_are_linked_ordered_and_checked(spark):
    calls = spark.createDataFrame([
        (1, 1, "a", "sum", '{"y": 2, "x": 1}', None), (1, 3, "b", "sum", '{"x": "one", "z": 0}', "a"), (1, 5, "c", "sum", "[1]", "b"), (1, 7, "d", "sum", '{"x": 3}', "c"),
        (2, 1, "a", "sum", '{"x": 1}', "b"), (2, 3, "b", "sum", '{"x": 1}', "a"), (3, 1, "a", "none", "{}", "missing"), (3, 1, "a", "none", "{}", "missing"), (4, 1, None, "sum", "{}", None),
    ], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "a", "3"), (1, 2, "a", "3"), (9, 1, "q", None)], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("sum", "x", "integer", True), ("sum", "y", "number", False)], "name string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in tool_calls.link_tool_calls(calls, results, schemas).collect()}
    assert {k: (r.status, r.depth) for k, r in got.items()} == {
        (1, "a"): ("ok", 0), (1, "b"): ("invalid_arguments", 1), (1, "c"): ("invalid_json", 2), (1, "d"): ("no_result", 3),
        (2, "a"): ("circular", None), (2, "b"): ("circular", None), (3, "a"): ("unknown_tool", 0), (9, "q"): ("orphan_result", None)}
    assert got[1, "a"].message == '{"arguments":{"x":1,"y":2},"id":"a","name":"sum","result":"3"}'
    assert sorted(got[1, "b"].problems) == ["x", "z"]


def test_tool_calls_without_a_conversation_id_are_linked(spark):
    calls = spark.createDataFrame([(None, 1, "a", "sum", "{}", None), (None, 3, "b", "sum", "{}", "a")], "conv_id long, turn long, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(None, 2, "a", "3"), (None, 4, "q", "4")], "conv_id long, turn long, call_id string, content string")
    schemas = spark.createDataFrame([("sum", "x", "integer", False)], "name string, parameter string, type string, required boolean")
    got = tool_calls.link_tool_calls(calls, results, schemas).collect()
    assert {(r.conv_id, r.call_id, r.status, r.depth) for r in got} == {(None, "a", "ok", 0), (None, "b", "no_result", 1), (None, "q", "orphan_result", None)}


def test_pages_without_an_id_are_archived(spark):
    pages = spark.createDataFrame([(None, None, "same"), (None, "http://x.org/", "same"), (1, None, "same"), (2, None, "same")], "page_id long, url string, html string")
    got = warc.archive_pages(pages).collect()
    assert sorted((r.page_id or 0, r.record_type, r.payload_bytes, r.refers_to) for r in got) == [
        (0, "response", 4, None), (0, "response", 4, None), (1, "revisit", 4, 2), (2, "response", 4, None)]


def test_archives_are_split_into_members_and_read_back(spark):
    html = ["<p>é</p>", "", None, "<p>é</p>", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n", "x" * 3_000_000, "<p>é</p>"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x.org/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(pages.repartition(2)).collect()}
    assert [got[i].payload_bytes for i in range(7)] == [len((h or "").encode()) for h in html]
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {0: 6, 3: 6, 1: 2}
    assert got[1].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"  # SHA-1 of nothing
    assert warc.archive_pages(pages.where("false")).count() == 0


def test_records_of_one_stream_or_many_members():
    items = [warc.record(i, None, b"\r\n\r\n" * i, None, "X") for i in range(50)]
    for stream in (gzip.compress(b"".join(items)), b"".join(map(gzip.compress, items))):
        assert list(warc.records(io.BytesIO(stream).read, 64)) == items


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    v = np.repeat(centres, 20, 0) + rng.normal(size=(1200, 16)) * 0.16
    v[5] = v[6]
    rows = [(i, x) for i, x in enumerate(v.tolist())] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16)]
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(1200)])
    assert len(got) == 1204 and (found <= near).all() and found.sum() >= 0.98 * near.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(2000, 2004))


def test_large_group_of_close_vectors_is_dealt_into_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "PART", 100)
    rng = np.random.default_rng(3)
    v = np.concatenate([np.ones((1, 16)), 1 + rng.normal(size=(500, 16)) * 0.1, rng.normal(size=(300, 16))])  # a hub first
    v = np.concatenate([v, v[:40]])  # exact copies
    rows = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(rows).collect()}
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.95).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(v))])
    assert (found <= near).all() and found.sum() >= 0.98 * near.sum()
    assert {got[i].component_id for i in range(501)} == {0}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 20)] + [(7, 7), (3, 2)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 51)} | {100 + i: 100 for i in range(1, 20)}
