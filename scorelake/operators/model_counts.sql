-- Models (no source or developer filter): runs and distinct sources per model id.
SELECT model_id,
       count(*) AS runs,
       count(DISTINCT coalesce(json_extract_string(line, '$.source_metadata.source_name'), '__missing_source__')) AS sources
FROM winning_run_records
GROUP BY model_id
