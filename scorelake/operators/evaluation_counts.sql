-- Evaluations per source (no source filter): metric rows, distinct runs and distinct models per source and
-- stored evaluation name.
SELECT coalesce(json_extract_string(w.line, '$.source_metadata.source_name'), '__missing_source__') AS source,
       m.evaluation_name,
       count(*) AS metric_rows,
       count(DISTINCT m.evaluation_id) AS runs,
       count(DISTINCT w.model_id) AS models
FROM evaluation_metrics m JOIN winning_run_records w ON m.evaluation_id = w.evaluation_id
GROUP BY 1, 2
