-- Stored samples matching a metric of their run by result id: an instance row whose run has a metric row with
-- the same non-NULL evaluation_result_id (exact text), once per instance row.
SELECT i.evaluation_id, i.sample_id, i.result_join_id
FROM instance_rows i
WHERE i.evaluation_result_id IS NOT NULL
  AND EXISTS (SELECT 1 FROM metric_rows m
              WHERE m.evaluation_id = i.evaluation_id AND m.evaluation_result_id = i.evaluation_result_id)
