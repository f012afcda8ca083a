"""Lenient access to parsed JSON (VariantType).

Lines are parsed once; a sub-object of the wrong type simply yields NULL on access, which is the leniency
ingest needs. Types are checked with ``schema_of_variant`` where JSON
type matters (a boolean must be a real JSON boolean, a number a real number).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"

# Text accepted as a number by the lenient score parser: a decimal (with optional exponent), or nan/inf.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_TEXT = r"(?i)^[+-]?(nan|inf|infinity)$"

#: Options of ``from_json``: strict syntax, and texts as long as a string column can hold.
STRICT_JSON = {
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1), "maxNestingDepth": "10000",
}


def parse(line: Column) -> Column:
    """Parse JSON text into a variant; NULL for invalid or truncated text, and for text that goes on after its value.

    Spark stops reading after the first value. The text is therefore parsed as the first of two array elements, the
    second being its own hash, which is found in its place only if the text is exactly one value.
    """
    mark = F.hex(F.xxhash64(line))
    pair = F.from_json(F.concat(F.lit("["), line, F.lit(',"'), mark, F.lit('"]')), "variant", STRICT_JSON)
    whole = F.filter(F.array(pair), lambda p: (F.try_variant_get(p, "$[1]", "string") == mark) & F.try_variant_get(p, "$[2]", "variant").isNull())
    return F.get(F.transform(whole, lambda p: F.try_variant_get(p, "$[0]", "variant")), F.lit(0))


def get(v: Column, path: str) -> Column:
    """The variant at a JSON path (NULL when absent or when a parent has the wrong type)."""
    return F.try_variant_get(v, path, "variant")


def get_str(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def get_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def get_long(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "bigint")


def json_type(v: Column) -> Column:
    """Spark's name for the JSON type of a variant, e.g. 'STRING', 'BOOLEAN', 'VOID', 'OBJECT<...>'."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT<"), F.lit(False))


def text_is_object(line: Column) -> Column:
    """For text that parsed as JSON: whether it is an object (its first non-space character is '{')."""
    return line.rlike(r"^[ \t\r\n]*\{")


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == "STRING", F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(NUMBER_TYPES), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(json_type(v) == "BOOLEAN", F.lit(False))


def number_or_null(v: Column) -> Column:
    """A double when the variant is a JSON number, else NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def long_or_null(v: Column) -> Column:
    return F.when(is_number(v), F.try_variant_get(v, "$", "bigint"))


def boolean_or_null(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def string_or_null(v: Column) -> Column:
    return F.when(is_string(v), F.try_variant_get(v, "$", "string"))


def text_number(s: Column) -> Column:
    """Lenient float parse of text: decimals with optional exponent, and nan/inf in any case."""
    t = F.trim(s)
    low = F.lower(F.regexp_replace(t, r"^\+", ""))
    return (
        F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
        .when(t.rlike(SPECIAL_TEXT) & low.endswith("nan"), F.lit(float("nan")))
        .when(t.rlike(SPECIAL_TEXT) & low.startswith("-"), F.lit(float("-inf")))
        .when(t.rlike(SPECIAL_TEXT), F.lit(float("inf")))
    )


def lenient_score(v: Column) -> Column:
    """Score of a result: a JSON number, true as 1.0, false as 0.0, or numeric text; else NULL."""
    t = json_type(v)
    return (
        F.when(t.rlike(NUMBER_TYPES), F.try_variant_get(v, "$", "double"))
        .when(t == "BOOLEAN", F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when(t == "STRING", text_number(F.try_variant_get(v, "$", "string")))
    )
