-- Every accepted run record in the shape of the winning run records (no replace-by-id), so that statements over
-- winning records can be applied to all accepted records.
SELECT eid AS evaluation_id, mid AS model_id, line_id, batch, landed_at, line FROM accepted_run_records
