-- Stored samples matching a metric of their run by normalized name where a result id is missing: an instance row
-- whose run has a metric row with the same name key, and either side's evaluation_result_id is NULL.
SELECT i.evaluation_id, i.sample_id, i.result_join_id
FROM instance_rows i
WHERE EXISTS (SELECT 1 FROM metric_rows m
              WHERE m.evaluation_id = i.evaluation_id AND m.name_join_id = i.name_join_id
                AND (m.evaluation_result_id IS NULL OR i.evaluation_result_id IS NULL))
