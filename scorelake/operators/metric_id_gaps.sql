-- Example metric rows missing a result id, metric id or kind: the first 50 by run id and position.
SELECT evaluation_id, metric_index, evaluation_name, metric_id, metric_name, metric_kind
FROM metric_rows
WHERE evaluation_result_id IS NULL OR metric_id IS NULL OR metric_kind IS NULL
ORDER BY evaluation_id, metric_index
LIMIT 50
