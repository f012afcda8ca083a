"""Reading tables, Arrow-batched work on texts and small expression helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


#: A word: a run of characters other than space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate an array expression once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def table(spark, folder: str, name: str) -> DataFrame:
    """A Parquet table of a folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def append_from_text(docs: DataFrame, text: Column, keep: list[str], fields: str, compute: Callable[[list], list], rows: int = 256) -> DataFrame:
    """The columns ``keep`` and those that ``compute`` makes from a column of texts, ``rows`` texts at a time.

    ``fields`` declares the new columns; ``compute`` returns one array for each. Spark bounds the bytes of a batch, and
    slices of it are worked on one after another, so long texts do not add up in memory.
    """
    new = StructType.fromDDL(fields)
    slim = docs.select(*[F.col(f"`{c}`") for c in keep if c not in new.names], text.alias("_text"))
    schema = StructType(slim.schema.fields[:-1] + new.fields)
    names, kinds = schema.names, [to_arrow_type(f.dataType) for f in new]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                made = [a.cast(k) if isinstance(a, pa.Array) else pa.array(a, k) for a, k in zip(compute(part.column(part.num_columns - 1).to_pylist()), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=names)

    return slim.mapInArrow(run, schema)


def labelled_sample(labels: DataFrame, id_col: str, label: str, per_class: int, top: int = 1) -> DataFrame:
    """At most ``per_class`` ids of each label from 0 to ``top`` with the label, the same ids at every call: (id, label).

    An id with different labels is left out. The bound makes the result safe to broadcast.
    """
    marks = labels.where(F.col(label).isin(*range(top + 1))).groupBy(F.col(id_col).alias("id")).agg(F.min(label).alias("label"), F.max(label).alias("other"))
    marks = marks.where("label = other").select("id", "label")
    pick = lambda k: marks.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(per_class)
    return reduce(DataFrame.unionAll, map(pick, range(top + 1)))
