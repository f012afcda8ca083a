-- Coverage of the model with the most runs (ties by model id): per source and evaluation name its metric rows,
-- mean score and latest retrieval time.
WITH chosen AS (
    SELECT model_id FROM winning_run_records GROUP BY model_id ORDER BY count(*) DESC, model_id LIMIT 1
),
runs AS (
    SELECT w.evaluation_id,
           coalesce(json_extract_string(w.line, '$.source_metadata.source_name'), '__missing_source__') AS source,
           t.retrieved_at
    FROM winning_run_records w
    JOIN chosen c ON c.model_id = w.model_id
    JOIN run_times t ON t.evaluation_id = w.evaluation_id
)
SELECT r.source, m.evaluation_name, count(*) AS observations, avg(m.score) AS avg_score,
       max(r.retrieved_at) AS last_retrieved_at
FROM metric_rows m JOIN runs r ON r.evaluation_id = m.evaluation_id
GROUP BY r.source, m.evaluation_name
