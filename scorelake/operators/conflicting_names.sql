-- Names used with conflicting metadata across sources: per name key over all metric rows, the number of distinct
-- (lower_is_better, metric_unit, metric_kind, evaluation_description) tuples, NULL being a value, when above one;
-- and names used more than once inside one run, also with equal tuples.
SELECT name_join_id,
       CAST(NULL AS VARCHAR) AS scope_id,
       count(DISTINCT {'d': lower_is_better, 'u': metric_unit, 'k': metric_kind, 'e': evaluation_description}) AS variants,
       count(*) AS rows
FROM metric_rows
GROUP BY name_join_id
HAVING count(DISTINCT {'d': lower_is_better, 'u': metric_unit, 'k': metric_kind, 'e': evaluation_description}) > 1
UNION ALL
SELECT name_join_id,
       evaluation_id AS scope_id,
       count(DISTINCT {'d': lower_is_better, 'u': metric_unit, 'k': metric_kind, 'e': evaluation_description}) AS variants,
       count(*) AS rows
FROM metric_rows
GROUP BY name_join_id, evaluation_id
HAVING count(*) > 1
