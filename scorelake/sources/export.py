"""Writing runs back out: JSON lines, and a datastore tree of run files with their sample files.

Files are written by executors with pyarrow's file system layer (local paths, HDFS or object stores,
whatever the deployment's pyarrow supports). Rows are partitioned by file and sorted inside each
partition, so every file is written and hashed as one stream without collecting it anywhere.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.functions import text

EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def write_aggregate_lines(runs: DataFrame, path: str) -> DataFrame:
    """Write one JSON line per stored run (its winning record, equal by value to the input) and return them."""
    lines = runs.select("evaluation_id", F.col("raw_json").alias("line"))
    lines.select("line").write.mode("errorifexists").text(path)
    return lines


def path_part(c: Column, default: str) -> Column:
    """Path component: runs outside A-Za-z0-9._- become '_', stripped of '_' at both ends, case kept."""
    return text.slug(c, "_", False, default)


def benchmark_of(evaluation_id: Column) -> Column:
    """The benchmark that a run id begins with."""
    first = F.substring_index(evaluation_id, "/", 1)
    return path_part(F.when(first != "", first), "unknown_benchmark")


def datastore_layout(runs: DataFrame) -> DataFrame:
    """Benchmark, developer, model and file names of every run in a datastore tree."""
    eid, mid = F.col("evaluation_id"), F.col("model_id")
    has = mid.contains("/")
    dev = F.when(has, F.substring_index(mid, "/", 1)).otherwise(F.lit("unknown_developer"))
    model = F.when(has, F.regexp_extract(mid, r"(?s)^[^/]*/(.*)$", 1)).otherwise(mid)
    h = F.md5(eid)
    uuid = F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12),
    )
    out = runs.select(
        "evaluation_id",
        "raw_json",
        benchmark_of(eid).alias("benchmark"),
        path_part(F.when(dev != "", dev), "unknown_developer").alias("developer"),
        path_part(F.when(model != "", model), "unknown_model").alias("model"),
        uuid.alias("uuid"),
    )
    folder = F.concat_ws("/", F.lit("data"), "benchmark", "developer", "model")
    return out.withColumns(
        {
            "run_path": F.concat(folder, F.lit("/"), F.col("uuid"), F.lit(".json")),
            "samples_path": F.concat(folder, F.lit("/"), F.col("uuid"), F.lit("_samples.jsonl")),
        }
    )


def open_folder(root: str):
    """File system and base path for a folder given as a local path, a file: URI or another URI."""
    from pyarrow import fs

    if root.startswith("file:"):
        return fs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/").rstrip("/")
    if "://" in root:
        filesystem, base = fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", root))
        return filesystem, base.rstrip("/")
    return fs.LocalFileSystem(), root.rstrip("/")


def _attempt_suffix() -> str:
    """A name suffix unique to this task attempt, for files written before they are moved into place."""
    import uuid

    from pyspark import TaskContext

    ctx = TaskContext.get()
    return f".attempt-{ctx.taskAttemptId() if ctx else 'local'}-{uuid.uuid4().hex[:8]}"


class AtomicFile:
    """An output stream that becomes visible under its final path only when closed without error.

    A task attempt that dies mid-file leaves only its own temporary file; a retried or speculative attempt
    writes its own copy, and the last completed move wins with a whole file.
    """

    def __init__(self, filesystem, path: str):
        self.filesystem, self.path = filesystem, path
        self.tmp = path + _attempt_suffix()
        filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
        self.out = filesystem.open_output_stream(self.tmp)

    def write(self, data: bytes) -> None:
        self.out.write(data)

    def close(self) -> None:
        self.out.close()
        self.filesystem.move(self.tmp, self.path)

    def __enter__(self):
        return self

    def __exit__(self, exc_type, exc, tb):
        if exc_type is None:
            self.close()
        else:
            self.out.close()
            self.filesystem.delete_file(self.tmp)


def _stream_files(root: str, key: str, path_col: str, line_col: str):
    """mapInPandas body: write each file's lines (already grouped and sorted) and hash them as they go."""

    def run(batches):
        filesystem, base = open_folder(root)
        current, out, digest, rows, target = None, None, None, 0, None
        done = []

        def finish():
            if current is not None:
                out.close()
                done.append((current, target, rows, digest.hexdigest()))

        try:
            for pdf in batches:
                for k, p, line in zip(pdf[key], pdf[path_col], pdf[line_col]):
                    if k != current:
                        finish()
                        current, target, rows, digest = k, p, 0, hashlib.sha256()
                        out = AtomicFile(filesystem, f"{base}/{p}")
                    data = (line + "\n").encode("utf-8")
                    out.write(data)
                    digest.update(data)
                    rows += 1
        except BaseException:
            if out is not None and not out.out.closed:
                out.__exit__(Exception, None, None)
            raise
        finish()
        yield pd.DataFrame(done, columns=[key, "path", "rows", "checksum"])

    return run


def _write_files(df: DataFrame, root: str, key: str, path_col: str, line_col: str, order: list[str]) -> DataFrame:
    schema = f"{key} string, path string, rows bigint, checksum string"
    return (
        df.repartition(key)
        .sortWithinPartitions(key, *order)
        .select(key, path_col, line_col)
        .mapInPandas(_stream_files(root, key, path_col, line_col), schema)
    )


def _sample_line(instances: DataFrame) -> Column:
    return F.to_json(
        F.struct(
            "evaluation_id", "sample_id", "evaluation_name", "model_id", "evaluation_result_id",
            F.struct(F.col("score"), F.col("is_correct")).alias("evaluation"),
        )
    )


def _write_runs(root: str):
    def run(batches):
        filesystem, base = open_folder(root)
        for pdf in batches:
            for p, doc, sp, n in zip(pdf["run_path"], pdf["run_json"], pdf["samples_path"], pdf["sample_rows"]):
                with AtomicFile(filesystem, f"{base}/{p}") as out:
                    out.write(json.dumps(json.loads(doc), indent=2, ensure_ascii=False).encode("utf-8"))
                if n == 0:
                    with AtomicFile(filesystem, f"{base}/{sp}"):
                        pass
            yield pdf[["evaluation_id"]]

    return run


def export_datastore(runs: DataFrame, instances: DataFrame, root: str) -> DataFrame:
    """Write data/<benchmark>/<developer>/<model>/<uuid>.json per run plus its samples file (sorted by
    sample id), stamping format, file path, hash algorithm, SHA-256 checksum and row count on the run."""
    layout = datastore_layout(runs)
    samples = instances.join(layout.select("evaluation_id", "samples_path"), "evaluation_id").withColumn(
        "line", _sample_line(instances)
    )
    written = _write_files(samples, root, "evaluation_id", "samples_path", "line", ["sample_id", "result_join_id"])
    summary = layout.join(written.select("evaluation_id", "rows", "checksum"), "evaluation_id", "left").withColumns(
        {
            "sample_rows": F.coalesce("rows", F.lit(0)).cast("bigint"),
            "checksum": F.coalesce("checksum", F.lit(EMPTY_SHA256)),
        }
    )
    stamp = F.to_json(
        F.struct(
            F.lit("jsonl").alias("format"),
            F.col("samples_path").alias("file_path"),
            F.lit("sha256").alias("hash_algorithm"),
            F.col("checksum").alias("checksum"),
            F.col("sample_rows").alias("total_rows"),
        )
    )
    fields = F.map_filter(
        F.try_variant_get(F.try_parse_json("raw_json"), "$", "map<string,variant>"),
        lambda k, x: k != "detailed_evaluation_results",
    )
    body = F.to_json(F.map_concat(fields, F.create_map(F.lit("detailed_evaluation_results"), F.parse_json(stamp))))
    summary = summary.withColumn("run_json", body)
    done = summary.select("evaluation_id", "run_path", "run_json", "samples_path", "sample_rows").mapInPandas(_write_runs(root), "evaluation_id string")
    return summary.join(done, "evaluation_id", "left_semi").select(
        "evaluation_id", "benchmark", "developer", "model", "sample_rows", "checksum", "run_path", "samples_path"
    )


def export_report(exported: DataFrame) -> DataFrame:
    """Run files per benchmark and sample rows, plus a total row whose benchmark is NULL."""
    g = exported.rollup("benchmark").agg(
        F.count("*").alias("run_files"),
        F.sum("sample_rows").cast("bigint").alias("sample_rows"),
        F.grouping("benchmark").alias("_total"),
    )
    return g.orderBy("_total", "benchmark").drop("_total")


def sample_file_digests(sample_lines: DataFrame, lines_per_block: int = 4096, piece_bytes: int = 1 << 22) -> DataFrame:
    """Per sample-file key: rows, non-blank rows and SHA-256 of its lines in line order, each newline-ended.

    A checksum has to read its file in order, in one task. So that this task need not sort the lines of a large file, they are
    first sorted and compressed in blocks, all over the cluster; it then sorts the blocks and hashes them one after another.
    Lines without a number are in the order of their ids.
    """
    from scorelake.functions import keys

    keyed = sample_lines.select(
        keys.file_link_key(F.col("file_path")).alias("file_key"), F.floor(F.coalesce("line_no", "line_id") / lines_per_block).alias("block"),
        "line_no", "file_path", "line_id", F.coalesce("line", F.lit("")).alias("line"),
    ).filter(F.col("file_key").isNotNull())

    def pack(batches):
        at, piece, held, size, nonblank = None, 0, [], 0, 0
        columns = ["file_key", "block", "piece", "rows", "actual_rows", "data"]
        packed = lambda: pd.DataFrame([(*at, piece, len(held), nonblank, zlib.compress(b"".join(held), 1))], columns=columns)
        for pdf in batches:
            for k, block, line in zip(pdf["file_key"], pdf["block"], pdf["line"]):
                if held and ((k, block) != at or size >= piece_bytes):
                    yield packed()
                    piece, held, size, nonblank = piece + 1, [], 0, 0
                at = (k, block)
                held.append((line + "\n").encode("utf-8"))
                size += len(held[-1])
                nonblank += 1 if line.strip() else 0
        if held:
            yield packed()

    def run(batches):
        current, digest, rows, nonblank = None, None, 0, 0
        done = []
        for pdf in batches:
            for k, n, filled, data in zip(pdf["file_key"], pdf["rows"], pdf["actual_rows"], pdf["data"]):
                if k != current:
                    if current is not None:
                        done.append((current, rows, nonblank, digest.hexdigest()))
                    current, digest, rows, nonblank = k, hashlib.sha256(), 0, 0
                digest.update(zlib.decompress(data))
                rows += n
                nonblank += filled
        if current is not None:
            done.append((current, rows, nonblank, digest.hexdigest()))
        yield pd.DataFrame(done, columns=["file_key", "rows", "actual_rows", "sha256"])

    blocks = (
        keyed.repartition("file_key", "block")
        .sortWithinPartitions("file_key", "block", "line_no", "file_path", "line_id")
        .select("file_key", "block", "line")
        .mapInPandas(pack, "file_key string, block bigint, piece bigint, rows bigint, actual_rows bigint, data binary")
    )
    return (
        blocks.repartition("file_key")
        .sortWithinPartitions("file_key", "block", "piece")
        .select("file_key", "rows", "actual_rows", "data")
        .mapInPandas(run, "file_key string, rows bigint, actual_rows bigint, sha256 string")
    )


def verify_sample_files(runs: DataFrame, digests: DataFrame) -> DataFrame:
    """Each run's declared sample file against its declared checksum and row count."""
    r = runs.filter(F.col("detailed_results_file_key").isNotNull()).select(
        "evaluation_id",
        F.col("detailed_results_file_key").alias("file_key"),
        F.col("detailed_results_checksum").alias("declared"),
        F.col("detailed_results_total_rows").alias("total_rows"),
    )
    j = r.join(digests, "file_key", "left")
    found = F.col("sha256").isNotNull()
    return j.select(
        "evaluation_id",
        found.alias("file_found"),
        F.when(found, F.col("actual_rows")).otherwise(F.lit(0)).cast("bigint").alias("actual_rows"),
        F.when(found & F.col("declared").isNotNull(), F.lower(F.col("declared")) == F.col("sha256")).alias("checksum_ok"),
        F.when(found & F.col("total_rows").isNotNull(), F.col("actual_rows") == F.col("total_rows")).alias("rows_ok"),
    )
