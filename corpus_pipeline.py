"""The corpus pipeline: documents in, clean, unique, mixed and encoded documents out.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is written and read again as the next
stage's input. All stages but the last keep the columns of documents. A table read again has no order of its own, so the
mixed order travels as each row's place: ``mix_slot`` and ``mix_place``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.llm import minmax_dedup, quality_model, sentencepiece_codec, source_mixing, toxicity
from scorelake.llm.stages import table
from scorelake.session import written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the severity model does not find toxic."""
    model = toxicity.fit_toxicity(docs, table(spark, folder, "labels"))
    return toxicity.score_toxicity(docs, model, docs.columns).where(~F.col("toxic")).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts."""
    model = quality_model.fit_quality(docs, table(spark, folder, "labels"))
    return quality_model.score_quality(docs, model, docs.columns).where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, and all documents without an id."""
    kept = minmax_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept.where("doc_id is not null"), "doc_id", "left_semi").select(*docs.columns).unionAll(docs.where("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place in an order that mixes their sources by smoothed text volume."""
    return source_mixing.mix_sources(docs, size=F.length("text"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as SentencePiece ids with their place, in mixed order; TOKENIZER_DIR names the folder of the vocabulary."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    place = ["mix_slot", "mix_place"]
    return sentencepiece_codec.encode_texts(docs.orderBy(*place), model, ["doc_id", "source", *place])


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
