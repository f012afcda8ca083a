"""Reordered texts: compared with a loop over lines, and restored exactly."""

import hashlib
import re

from pyspark.sql import functions as F

from scorelake.llm.fill_in_middle import fill_in_middle, original_text

SCHEMA = "doc_id long, text string, output string, lang string"
# Made-up texts: blank lines, no last line break, other line separators, markers in the text, characters beyond 16 bits.
TEXTS = ["", None, "\n", "\n\n", "one line", "a\nb\nc", "a\n\nb\n", "ends\r\nlike this\x0b\n", "has <P> inside\nb\n", "<S", "<\nP>\n<",
         "😀 ñ\n😀\n", "x" * 300_000, "long\n" * 100_000, "S>\nM>\n", "a\nb\nc"]


def by_loop(doc_id, text, percent=100, spm=50):
    """Lines counted and cut one by one."""
    text = text or ""
    digits = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    a, b, c = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < spm:
        return len(lines), "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return len(lines), "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_equals_loop_and_restores(spark):
    rows = [(i, t, "kept column of the same name", None) for i, t in enumerate(TEXTS * 4)] + [(None, "a\nb\n", None, None), (3, "\n\n", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for percent, spm in ((100, 50), (40, 0)):
        made = fill_in_middle(docs, ["doc_id", "lang"], percent=percent, spm_percent=spm)
        got = made.withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
        key = lambda r: tuple((v is None, v or 0) for v in r)
        assert sorted(((r.doc_id, *r[2:7]) for r in got), key=key) == sorted(((d, *by_loop(d, t, percent, spm)) for d, t, _, _ in rows), key=key)
        assert sorted(r.restored for r in got) == sorted(t or "" for _, t, _, _ in rows)
    assert {r.form for r in fill_in_middle(docs, ["doc_id"]).collect()} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    made = fill_in_middle(spark.createDataFrame([], SCHEMA), ["doc_id", "output"])
    assert made.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"] and made.count() == 0
