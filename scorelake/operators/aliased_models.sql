-- Canonical model per run: the alias target when the run's model id is an alias (exact match), else its own id.
SELECT w.evaluation_id, w.model_id,
       coalesce(a.canonical_model_id, w.model_id) AS canonical_model_id,
       a.alias IS NOT NULL AS aliased
FROM winning_run_records w LEFT JOIN model_aliases a ON a.alias = w.model_id
