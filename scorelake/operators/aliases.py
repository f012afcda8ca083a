"""Find model ids that look like other spellings of a known model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def plain_form(c: Column) -> Column:
    """Lower-cased letters and digits of any script, everything between them one '-'."""
    return F.regexp_replace(F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]+", "-"), "^-|-$", "")


def propose_aliases(ids: DataFrame, aliases: DataFrame) -> DataFrame:
    """Candidates for the alias table from every use of a model id (column model_id, one row a use).

    Ids of one known developer whose names are alike are one model, and its most used spelling is the main one. The others are
    proposed as its aliases; an id without a developer may belong to any main spelling of its name, and `candidates` counts them.
    """
    has = F.col("model_id").contains("/")
    developer = plain_form(F.when(has, F.substring_index("model_id", "/", 1)).otherwise(F.lit(UNKNOWN)))
    name = plain_form(F.when(has, F.regexp_extract("model_id", r"(?s)^[^/]*/(.*)$", 1)).otherwise(F.col("model_id")))
    known = ids.groupBy("model_id").agg(F.count("*").alias("records")).select("model_id", "records", F.when(developer == "", UNKNOWN).otherwise(developer).alias("developer"), name.alias("name"))
    known = known.filter("name != ''")
    best = F.min_by("model_id", F.struct(-F.col("records"), F.col("model_id")))
    main = known.filter(F.col("developer") != UNKNOWN).groupBy("developer", "name").agg(best.alias("canonical_model_id"))
    same = known.join(main, ["developer", "name"]).filter(F.col("model_id") != F.col("canonical_model_id"))
    free = known.filter(F.col("developer") == UNKNOWN).join(main.drop("developer"), "name")
    counts = main.groupBy("name").agg(F.count("*").alias("candidates"))
    columns = [F.col("model_id").alias("alias"), "canonical_model_id", "records", "candidates"]
    rows = same.withColumn("candidates", F.lit(1).cast("bigint")).select(*columns).unionByName(free.join(counts, "name").select(*columns))
    return rows.join(aliases.select("alias").distinct(), "alias", "left_anti")
