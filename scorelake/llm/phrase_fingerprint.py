"""Fingerprints of texts from their Lempel-Ziv phrases: texts that would compress well together have fingerprints alike.

A text is read word by word. A phrase is the longest run of words already in the text's dictionary, and one word more;
it joins the dictionary. The fingerprint holds the smallest hashes of all phrases, so the share that two fingerprints have
in common estimates the share of phrases that the texts have in common.
"""

from __future__ import annotations

import heapq

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.stages import append_from_text, let

SIZE = 128
LONG_WORD, PIECE = 24, 8


def words(text: str) -> list[str]:
    """Runs of characters other than white space; long ones, as in scripts without spaces, in pieces of eight characters."""
    found = text.split()
    if found and max(map(len, found)) > LONG_WORD:
        return [w[i:i + PIECE] for w in found for i in range(0, len(w), len(w) if len(w) <= LONG_WORD else PIECE)]
    return found


def phrases(text: str) -> set[str]:
    """The dictionary that the text builds up; a last run of words that is in it already adds nothing."""
    known: set[str] = set()
    phrase = ""
    for word in words(text):
        phrase = f"{phrase} {word}"
        if phrase not in known:
            known.add(phrase)
            phrase = ""
    return known


def fingerprint(text: str, size: int = SIZE) -> str:
    """The ``size`` smallest 32-bit hashes of the phrases, ascending, as eight hex digits each; fewer for a text of fewer phrases."""
    return "".join(f"{h:08x}" for h in heapq.nsmallest(size, {xxhash.xxh32_intdigest(p) for p in phrases(text)}))


def fingerprint_texts(docs: DataFrame, keep: list[str], columns: dict[str, str] | None = None, size: int = SIZE) -> DataFrame:
    """The columns ``keep`` and a fingerprint for each text column; ``columns`` names them (new name: text column).

    A null text counts as empty and, like one of white space only, has the empty fingerprint. Equal texts have equal fingerprints;
    those of one batch are read once. A kept column that has the name of a new one gives way to it.
    """
    columns = columns or {"fingerprint": "text"}

    def compute(rows: list[dict]) -> list[list[str]]:
        made = {text: fingerprint(text, size) for text in {text for row in rows for text in row.values()}}
        return [[made[row[name]] for row in rows] for name in columns]

    texts = F.struct(*[F.coalesce(F.col(text), F.lit("")).alias(name) for name, text in columns.items()])
    return append_from_text(docs, texts, keep, ", ".join(f"`{name}` string" for name in columns), compute)


def likeness(one: Column, other: Column, size: int = SIZE) -> Column:
    """Estimated share of phrases in common (0 to 1) from two fingerprints of up to ``size`` hashes; 1 for equal ones, also if both are empty.

    Of the smallest hashes of both texts together, it counts those that both fingerprints hold.
    """
    hashes = lambda f: F.regexp_extract_all(f, F.lit("[0-9a-f]{8}"), F.lit(0))
    shared = lambda a, b, least: F.size(F.array_intersect(F.array_intersect(a, b), least)) / F.size(least)
    estimate = let(F.struct(hashes(one).alias("a"), hashes(other).alias("b")), lambda p: let(
        F.slice(F.array_sort(F.array_union(p["a"], p["b"])), 1, size), lambda least: shared(p["a"], p["b"], least)))
    return F.when(one == other, F.lit(1.0)).otherwise(estimate)
