"""Join keys computed at ingest: result/name keys of metrics and samples, file keys of sample files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorelake.functions import text

# A sample file is linked to its run through the base name of the file. Names that end in a UUID
# (version 1-8, variant 8/9/a/b), optionally followed by "_samples" and ".json"/".jsonl", link by the UUID.
UUID_FILE_PATTERN = (
    r"(?i)([0-9a-f]{8}-[0-9a-f]{4}-[1-8][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})(?:_samples)?(?:\.jsonl?)?$"
)

# Key sources: which field produced result_join_id.
KEY_FROM_RESULT_ID = "evaluation_result_id"
KEY_FROM_NAME = "evaluation_name_fallback"


def file_link_key(path: Column) -> Column:
    """'uuid:<uuid>' for UUID-named files, else 'name:<lower base name>'; NULL for a NULL or blank name."""
    name = text.trim_ws(text.basename(path))
    found = F.regexp_extract(name, UUID_FILE_PATTERN, 1)
    return (
        F.when(path.isNull() | (name == ""), F.lit(None).cast("string"))
        .when(found != "", F.concat(F.lit("uuid:"), F.lower(found)))
        .otherwise(F.concat(F.lit("name:"), F.lower(name)))
    )


def result_join_id(result_id: Column, name_key: Column) -> Column:
    """A non-empty result id is the join key; otherwise the name key is."""
    return F.when(result_id.isNotNull() & (result_id != ""), result_id).otherwise(name_key)


def join_key_source(result_id: Column) -> Column:
    return F.when(result_id.isNotNull() & (result_id != ""), F.lit(KEY_FROM_RESULT_ID)).otherwise(F.lit(KEY_FROM_NAME))


def with_join_keys(df, name_col: str = "evaluation_name", result_id_col: str = "evaluation_result_id"):
    """Add name_join_id, result_join_id and join_key_source."""
    name_key = text.name_join_id(F.col(name_col))
    rid = F.col(result_id_col)
    return df.withColumns(
        {
            "name_join_id": name_key,
            "result_join_id": result_join_id(rid, name_key),
            "join_key_source": join_key_source(rid),
        }
    )
