-- Runs whose samples are missing, partial or fixed (from the sample coverage), most serious first: missing,
-- then partial, then repaired, then by run id; the first 100.
WITH issues AS (
    SELECT c.evaluation_id, c.detailed_results_total_rows, c.ingested_instance_rows, c.repaired_instance_rows,
           CASE WHEN c.detailed_results_total_rows IS NOT NULL
                THEN greatest(c.detailed_results_total_rows - c.ingested_instance_rows, 0) END AS missing_instance_rows,
           CASE WHEN c.ingested_instance_rows = 0 THEN 'missing_ingested_instances'
                WHEN c.repaired_instance_rows > 0 THEN 'repaired_instance_evaluation_id'
                WHEN c.detailed_results_total_rows IS NOT NULL AND c.ingested_instance_rows < c.detailed_results_total_rows
                    THEN 'partial_instance_ingest' END AS issue_type
    FROM run_sample_coverage c
)
SELECT i.evaluation_id,
       json_extract_string(w.line, '$.source_metadata.source_name') AS source_name,
       w.model_id,
       r.detailed_results_file_path,
       i.detailed_results_total_rows,
       i.ingested_instance_rows,
       CAST(i.missing_instance_rows AS BIGINT) AS missing_instance_rows,
       i.repaired_instance_rows,
       i.issue_type
FROM issues i
JOIN winning_run_records w ON w.evaluation_id = i.evaluation_id
JOIN evaluation_runs r ON r.evaluation_id = i.evaluation_id
WHERE i.issue_type IS NOT NULL
ORDER BY CASE i.issue_type WHEN 'missing_ingested_instances' THEN 0 WHEN 'partial_instance_ingest' THEN 1 ELSE 2 END,
         i.evaluation_id
LIMIT 100
