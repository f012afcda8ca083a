"""Leaderboard jobs over landed snapshots: the shared stages of one conversion run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from scorelake.operators import boards as B
from scorelake.plans.landing import Landing


class BoardRun:
    """One conversion of every landed snapshot; cells are split once and written to the work folder."""

    def __init__(self, landing: Landing):
        self.t = landing

    @cached_property
    def inputs(self) -> DataFrame:
        return B.board_inputs(self.t.board_files, self.t.board_sources)

    @cached_property
    def cells(self) -> DataFrame:
        return self.t.materialize(B.row_cells(self.inputs), "board_cells")

    @cached_property
    def models(self) -> DataFrame:
        return self.t.materialize(B.board_models(self.inputs, self.cells), "board_models")

    @cached_property
    def status(self) -> DataFrame:
        return self.t.materialize(B.source_status(self.inputs, self.t.board_sources, self.cells), "board_status")

    @cached_property
    def scores(self) -> DataFrame:
        return self.t.materialize(B.all_scores(self.inputs, self.cells, self.models), "board_scores")

    @cached_property
    def records(self) -> DataFrame:
        return self.t.materialize(B.assemble_records(self.inputs, self.scores, self.status), "board_records")

    def sample(self, target_rows: int = 200, min_per_source: int = 10, seed: int = 42) -> DataFrame:
        return B.board_sample(self.records, self.t.board_sources, target_rows, min_per_source, seed)

    def as_landed_lines(self) -> DataFrame:
        """The converted records as landed run lines, so they can go through the same run ingest. Their line ids are negative."""
        from pyspark.sql import functions as F

        return self.records.select(
            (-1 - F.shiftleft("file_id", 32) - F.col("row_idx")).alias("line_id"),
            F.col("path").alias("file_path"),
            F.col("row_idx").alias("line_no"),
            F.lit(0).alias("batch"),
            "landed_at",
            "line",
        )
