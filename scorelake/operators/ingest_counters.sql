-- Counters of one aggregate ingest before replace-by-id: accepted records, usable results over all accepted
-- records (the metric rows statement applied to every accepted record), and rejected lines.
SELECT (SELECT count(*) FROM accepted_run_records) AS runs_ingested,
       (SELECT count(*) FROM accepted_metric_rows) AS metrics_ingested,
       (SELECT count(*) FROM run_lines) - (SELECT count(*) FROM accepted_run_records) AS lines_rejected
