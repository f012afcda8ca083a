"""One function of (spark, folder of tables) for each corpus job, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import fill_in_middle, minmax_dedup, quality_model, quality_rules, sentencepiece_codec, source_mixing, toxicity, url_filter, vector_dedup, warc
from scorelake.llm.stages import table


def quality_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures and verdict of the certified quality rules for every document."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def source_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a corpus that mixes its sources by smoothed text volume."""
    docs = table(spark, folder, "documents").select("doc_id", "source", F.length("text").alias("size"))
    return source_mixing.mix_sources(docs, size=F.col("size"))


def url_filter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return url_filter.filter_urls(table(spark, folder, "pages"))


def toxicity_query(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity and verdict on toxic language for every document."""
    docs = table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, folder, "labels")), ["doc_id"])


def quality_classifier_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents never lends its labels to the fit."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality_model.fit_quality(docs, table(spark, folder, "labels").where(~held_out))
    return quality_model.score_quality(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def sentencepiece_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut into pieces with merge-dropout; TOKENIZER_DIR names the folder of the vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece_codec.encode_texts(table(spark, folder, "documents"), model, ["doc_id"])


def minhash_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, by runs of four words."""
    return minmax_dedup.near_duplicates(table(spark, folder, "documents"), words=4)


def embedding_dedup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Number of near-duplicates and group of every embedding."""
    return vector_dedup.near_duplicate_vectors(table(spark, folder, "embeddings"))


def warc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as found in archives that were written, normalised and read again."""
    return warc.archive_pages(table(spark, folder, "pages")).drop("url", "archive", "offset")


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document reordered for fill-in-the-middle training, as digests of the new text and of the text restored from it."""
    made = fill_in_middle.fill_in_middle(table(spark, folder, "documents"), ["doc_id"])
    restored = fill_in_middle.original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))
