"""scorelake: Spark-native ingest, linking, ranking and auditing of AI model evaluation results.

Raw inputs are landed JSON lines (one evaluation run, or one scored sample, per line) and leaderboard
snapshots. The library turns them into three serving tables (runs, metrics, samples), repairs the links
between samples and their runs, and answers ranking, comparison and data-quality questions over them.
Every operation is a plain function from DataFrames to DataFrames.
"""

__all__ = ["session"]
