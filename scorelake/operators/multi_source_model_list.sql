-- Models seen in at least two sources (source as in the source counts), with the sorted source list.
WITH pairs AS (
    SELECT DISTINCT model_id,
           coalesce(json_extract_string(line, '$.source_metadata.source_name'), '__missing_source__') AS source
    FROM winning_run_records
)
SELECT model_id, count(*) AS source_count, list_sort(list(source)) AS sources
FROM pairs
GROUP BY model_id
HAVING count(*) >= 2
