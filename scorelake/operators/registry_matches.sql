-- Registry match per metric row: by metric id first (smallest registry_id), else by normalized evaluation name
-- among rows of the run's source or of no source (source-specific first, then smallest registry_id).
-- Bounds are taken only from verified registry rows.
WITH rows AS (
    SELECT m.evaluation_id, m.metric_index, m.metric_id, m.name_join_id,
           coalesce(json_extract_string(w.line, '$.source_metadata.source_name'), '__missing_source__') AS source
    FROM metric_rows m JOIN winning_run_records w ON m.evaluation_id = w.evaluation_id
),
by_id AS (
    SELECT metric_id, min(registry_id) AS registry_id FROM metric_registry WHERE metric_id IS NOT NULL GROUP BY metric_id
),
names AS (
    SELECT registry_id, source_name,
           'name:' || regexp_replace(lower(regexp_replace(evaluation_name,
               '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g')),
               '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g') AS name_key
    FROM metric_registry
),
by_name AS (
    SELECT r.evaluation_id, r.metric_index, n.registry_id
    FROM rows r JOIN names n ON n.name_key = r.name_join_id AND (n.source_name IS NULL OR n.source_name = r.source)
    QUALIFY row_number() OVER (PARTITION BY r.evaluation_id, r.metric_index
                               ORDER BY n.source_name IS NULL, n.registry_id) = 1
),
chosen AS (
    SELECT r.evaluation_id, r.metric_index, r.source, r.metric_id, r.name_join_id,
           coalesce(i.registry_id, b.registry_id) AS registry_id,
           CASE WHEN i.registry_id IS NOT NULL THEN 'metric_id'
                WHEN b.registry_id IS NOT NULL THEN 'name' ELSE 'none' END AS match
    FROM rows r
    LEFT JOIN by_id i ON i.metric_id = r.metric_id
    LEFT JOIN by_name b ON b.evaluation_id = r.evaluation_id AND b.metric_index = r.metric_index
)
SELECT c.evaluation_id, c.metric_index, c.registry_id, c.match, g.canonical_name, g.family, g.lower_is_better,
       CASE WHEN g.verified THEN g.min_score END AS min_score,
       CASE WHEN g.verified THEN g.max_score END AS max_score
FROM chosen c LEFT JOIN metric_registry g ON g.registry_id = c.registry_id
