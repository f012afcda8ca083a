"""Cell-level rules for leaderboard snapshots: model names, numbers, metric headers and direction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions import variant as V
from scorelake.functions.text import collapse_ws, trim_ws

UNKNOWN_MODEL = "unknown-model"

# Header names (lower-cased) that are never metrics.
SKIP_HEADERS = [
    "", "#", "model", "key", "engine", "fullname", "name", "status", "main_language", "model_type", "type",
    "typename", "precision", "t", "weight type", "architecture", "moe", "flagged", "generation", "base model",
]
# Substrings of lower-cased header names that mark metadata columns.
SKIP_HEADER_PARTS = [
    "link", "date", "template", "license", "organization", "model sha", "provider", "hub", "available", "params",
    "parameter",
]
# Substrings of lower-cased header names that mark a lower-is-better metric.
LOWER_IS_BETTER_PARTS = [
    "\u2b07\ufe0f", "lower", "error", "mae", "rmse", "mse", "rank", "latency", "time", "cost", "improvability",
]
# Cleaned model names that mark a placeholder row in CSV boards.
PLACEHOLDER_MODELS = ["random", "n/a", "none"]

_TRAILING_MARKS = "(?U)\\s*[*\u26a0\ufe0f]+$"


def clean_model(raw: Column) -> Column:
    """Clean a model cell: BOM, Markdown link, HTML anchor, stray marks and white space; blank gives a default."""
    t = trim_ws(F.regexp_replace(raw, "\ufeff", ""))
    md = r"^\[([^\]]+)\]\([^)]+\)$"
    t = F.when(t.rlike(md), trim_ws(F.regexp_extract(t, md, 1))).otherwise(t)
    anchor = F.regexp_extract(t, r">([^<]+)</a>", 1)
    inner = F.when(
        anchor != "", trim_ws(F.regexp_replace(trim_ws(anchor), _TRAILING_MARKS, ""))
    ).otherwise(trim_ws(F.regexp_replace(t, _TRAILING_MARKS, "")))
    is_html = t.contains("<a ") | t.contains("</a>")
    t = F.when(is_html, trim_ws(F.regexp_replace(inner, "<[^>]+>", ""))).otherwise(t)
    t = trim_ws(F.regexp_replace(t, r"(?U)\s{2,}", " "))
    return F.when(t.isNull() | (t == ""), F.lit(UNKNOWN_MODEL)).otherwise(t)


def model_parts(clean: Column) -> dict[str, Column]:
    """Split a cleaned model at its first '/' into developer and name; no '/' means developer 'unknown'."""
    has = clean.contains("/")
    dev = F.when(has, F.substring_index(clean, "/", 1)).otherwise(F.lit("unknown"))
    name = F.when(has, F.regexp_extract(clean, r"(?s)^[^/]*/(.*)$", 1)).otherwise(clean)
    return {"model_id": F.concat(dev, F.lit("/"), name), "developer": dev, "model_name": name}


def parse_board_number(cell: Column) -> Column:
    t = F.regexp_replace(trim_ws(cell), ",", "")
    t = F.when(t.endswith("%"), trim_ws(F.substring(t, F.lit(1), F.length(t) - 1))).otherwise(t)
    return F.when(t.rlike(r"^[-+]?\d+(\.\d+)?$"), t.try_cast("double"))


def json_number(value: Column) -> Column:
    """A JSON number as it is, or a JSON string that reads as a board number; NULL for anything else."""
    return F.coalesce(V.number_or_null(value), parse_board_number(V.string_or_null(value)))


def json_text(value: Column) -> Column:
    """A JSON string's text, or the JSON text of another value; NULL for a JSON null."""
    kind, plain = V.json_type(value), F.to_json(value)
    return (
        F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .when(kind.rlike(r"^DECIMAL\(\d+,0\)$"), F.concat(plain, F.lit(".0")))
        .when(kind != "VOID", plain)
    )


def skip_header(header: Column) -> Column:
    low = F.lower(trim_ws(header))
    cond = low.isin(SKIP_HEADERS)
    for part in SKIP_HEADER_PARTS:
        cond = cond | low.contains(part)
    return cond


def lower_is_better(header: Column) -> Column:
    low = F.lower(header)
    cond = F.lit(False)
    for part in LOWER_IS_BETTER_PARTS:
        cond = cond | low.contains(part)
    return cond


def evaluation_name(header: Column) -> Column:
    return collapse_ws(header)


def id_slug(c: Column) -> Column:
    """Record-id slug: runs outside A-Za-z0-9._- become '-', stripped, lower-cased, 'unknown' if empty."""
    s = F.lower(F.regexp_replace(F.regexp_replace(c, r"[^A-Za-z0-9._-]+", "-"), r"^-+|-+$", ""))
    return F.when(s.isNull() | (s == ""), F.lit("unknown")).otherwise(s)
