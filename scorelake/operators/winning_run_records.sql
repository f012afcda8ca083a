-- Winning run records: per trimmed run id the accepted record last in arrival order (landed_at, file_path,
-- line_no; line_id breaks exact ties).
SELECT eid AS evaluation_id, mid AS model_id, line_id, batch, landed_at, line
FROM accepted_run_records
QUALIFY row_number() OVER (PARTITION BY eid ORDER BY landed_at DESC, file_path DESC, line_no DESC, line_id DESC) = 1
