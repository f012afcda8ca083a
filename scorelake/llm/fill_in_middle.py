"""Fill-in-the-middle training texts: cut at two line borders, the parts reordered around markers.

One full match of the line pattern keeps the end of every line it passed, so the number of lines and both cut places come
from the same match. Cuts and layout are drawn from a hash of the seed and the document's id: every run gives the same.
"""

from __future__ import annotations

import hashlib

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.stages import append_from_text

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
LINES = regex.compile(r"([^\n]*\n|[^\n]+)*")
MARKERS = regex.compile("|".join([PREFIX, SUFFIX, MIDDLE]))


def draws(seed: int, doc_id: str) -> list[int]:
    """Four numbers of 32 bits for a document: both cuts, whether it is reordered, and the layout."""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, cuts: tuple[int, int], layout: str) -> tuple[int, str, int | None, int | None, str]:
    """Number of lines, form, length of prefix and middle, and the text in its new order.

    ``cuts`` are reduced to a number of lines from 0 to all; a text that is empty or holds a marker stays plain.
    """
    ends = LINES.fullmatch(text).ends(1)
    if layout == PLAIN or not text or MARKERS.search(text):
        return len(ends), PLAIN, None, None, text
    first, second = (([0] + ends)[k] for k in sorted(c % (len(ends) + 1) for c in cuts))
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if layout == PSM:
        made = PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    else:
        made = SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle
    return len(ends), layout, first, second - first, made


def fill_in_middle(docs: DataFrame, keep: list[str], seed: int = 7, percent: int = 100, spm_percent: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns ``keep`` with n (lines), form, prefix_chars, middle_chars (code points) and output.

    ``percent`` of the documents are reordered, ``spm_percent`` of these with the suffix first. A null text counts as
    empty and a null id as an empty one. Rows that share an id draw the same numbers. A kept column that has the name of a new one gives way to it.
    """
    def compute(rows: list[dict]) -> list[list]:
        made = []
        for row in rows:
            first, second, chance, order = draws(seed, row["id"])
            layout = PLAIN if chance % 100 >= percent else SPM if order % 100 < spm_percent else PSM
            made.append(rearrange(row["text"], (first, second), layout))
        return [list(column) for column in zip(*made)]

    text = F.struct(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return append_from_text(docs, text, keep, "n long, form string, prefix_chars long, middle_chars long, output string", compute)


def original_text(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from. No part holds a marker, so the markers alone tell the parts apart."""
    part = lambda i: F.split(output, MARKERS.pattern)[i]
    return F.when(form == PSM, F.concat(part(1), part(3), part(2))).when(form == SPM, F.concat(part(2), part(3), part(1))).otherwise(output)
