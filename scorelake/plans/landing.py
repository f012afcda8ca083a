"""Lazily built serving tables over a folder of landed inputs.

`Landing(spark, folder)` reads the landed Parquet tables in `folder` and exposes the derived tables
(runs, metrics, sample links, instances, ...) as DataFrames. Each property builds its plan once per
object. The stages that many tables share -- the parsed lines, the winning run records, the linked
sample rows and the instance table -- are written once as Parquet to a fresh folder under the session's shared
folder (``spark.checkpoint.dir``) and read back, which cuts lineage and keeps every later plan from
re-parsing the JSON. (Writing the parsed lines also matters for the plan itself: a filter over
parse-derived columns would otherwise be pushed below the parse and repeat it once per predicate.)
"""

from __future__ import annotations

import threading
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake.operators import instances as I
from scorelake.operators import runs as R
from scorelake.session import fresh_dir, table_path


_SHARED: dict[tuple, "Landing"] = {}
_SHARED_LOCK = threading.Lock()


def input_signature(spark: SparkSession, folder: str) -> tuple:
    """Paths, sizes and modification times of the landed files (a listing; file contents are not read)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "length", "modificationTime")
    )
    return tuple(sorted((r[0], r[1], str(r[2])) for r in files.collect()))


class Landing:
    def __init__(
        self, spark: SparkSession, folder: str | None, work_dir: str | None = None, frames: dict[str, DataFrame] | None = None
    ):
        """`frames` supplies inputs as DataFrames (for example lines read from a datastore tree) in place of
        the landed tables of the same names in `folder`."""
        self.spark = spark
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # JSON with a repeated key is valid: the last one counts
        self.folder = folder
        self._work_dir = work_dir
        self._frames = frames or {}

    @classmethod
    def shared(cls, spark: SparkSession, folder: str) -> "Landing":
        """The serving tables of a landed folder, built once per session and input snapshot.

        Read-only jobs share them, the way queries share tables built by one ingest; a new landing changes
        the snapshot signature and so triggers a fresh build. Jobs that write build their own.
        """
        key = (spark.sparkContext.applicationId, folder, input_signature(spark, folder))
        with _SHARED_LOCK:
            if key not in _SHARED:
                _SHARED[key] = cls(spark, folder)
            return _SHARED[key]

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or fresh_dir(self.spark, "landing")

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread an input that arrives in fewer partitions than the cluster has cores (a no-op for big inputs)."""
        cores = self.spark.sparkContext.defaultParallelism
        return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        """Write a stage to a new folder and read it back; an attempt that failed does not stand in the way."""
        path = f"{self.work_dir}/{name}-{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        return self.spark.read.parquet(table_path(self.folder, name))

    # Aggregate ingest.
    @cached_property
    def run_lines(self) -> DataFrame:
        return self.table("run_lines")

    @cached_property
    def parsed_runs(self) -> DataFrame:
        return self.materialize(R.parse_run_lines(self.spread(self.run_lines)), "parsed_runs")

    @cached_property
    def accepted_runs(self) -> DataFrame:
        return R.accepted_records(self.parsed_runs)

    @cached_property
    def winning_runs(self) -> DataFrame:
        return R.winning_records(self.accepted_runs)

    @cached_property
    def runs(self) -> DataFrame:
        return self.materialize(R.extract_runs(self.winning_runs), "evaluation_runs")

    @cached_property
    def metrics(self) -> DataFrame:
        return self.materialize(R.explode_metrics(self.winning_runs), "evaluation_metrics")

    @cached_property
    def run_rejects(self) -> DataFrame:
        return R.run_rejects(self.parsed_runs)

    # Instance ingest.
    @cached_property
    def sample_lines(self) -> DataFrame:
        return self.table("sample_lines")

    @cached_property
    def parsed_samples(self) -> DataFrame:
        """Typed fields of the sample lines. Their texts stay in the landed table, see `sample_texts`."""
        return self.materialize(I.parse_sample_lines(self.spread(self.sample_lines)).drop("raw_json"), "parsed_samples")

    @cached_property
    def sample_texts(self) -> DataFrame:
        return self.sample_lines.select("line_id", F.col("line").alias("raw_json"))

    @cached_property
    def instance_records(self) -> DataFrame:
        return I.instance_records(self.parsed_samples)

    @cached_property
    def links(self) -> DataFrame:
        return I.sample_file_links(self.sample_lines, self.runs)

    @cached_property
    def linked_instances(self) -> DataFrame:
        return I.link_instances(self.instance_records, self.links)

    @cached_property
    def instances(self) -> DataFrame:
        """The instance table without texts; `I.with_texts` adds them where they are read or stored."""
        return self.materialize(I.instance_rows(self.linked_instances), "instance_evaluations")

    # Reference tables.
    @cached_property
    def metric_registry(self) -> DataFrame:
        return self.table("metric_registry")

    @cached_property
    def model_aliases(self) -> DataFrame:
        return self.table("model_aliases")

    @cached_property
    def board_files(self) -> DataFrame:
        return self.table("board_files")

    @cached_property
    def board_sources(self) -> DataFrame:
        return self.table("board_sources")

    @cached_property
    def boards(self):
        """One conversion of every landed leaderboard snapshot."""
        from scorelake.plans.boards import BoardRun

        return BoardRun(self)

    @cached_property
    def canonical(self) -> DataFrame:
        """Metric rows with their source, model and registry match (written once)."""
        from scorelake.operators import registry as G

        return self.materialize(G.canonical_metrics(self.metrics, self.runs, self.metric_registry), "canonical_metrics")
