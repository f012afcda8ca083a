-- Sizes of the three serving tables: runs, metric rows, distinct models, distinct non-NULL metric kinds and
-- instance rows.
SELECT (SELECT count(*) FROM evaluation_runs) AS evaluation_runs,
       (SELECT count(*) FROM metric_rows) AS evaluation_metrics,
       (SELECT count(DISTINCT model_id) FROM evaluation_runs) AS models,
       (SELECT count(DISTINCT metric_kind) FROM metric_rows) AS metric_kinds,
       (SELECT count(*) FROM instance_rows) AS instance_rows
