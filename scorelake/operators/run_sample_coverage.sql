-- Sample coverage per run that names a sample file: stored instance rows under its id and how many of them
-- were repaired or filled from the file link.
WITH per_run AS (
    SELECT evaluation_id,
           count(*) AS n,
           count(*) FILTER (WHERE evaluation_id_validation_status IN
               ('repaired_from_detailed_results', 'filled_from_detailed_results')) AS fixed
    FROM instance_rows
    GROUP BY evaluation_id
)
SELECT r.evaluation_id, r.detailed_results_total_rows,
       CAST(coalesce(p.n, 0) AS BIGINT) AS ingested_instance_rows,
       CAST(coalesce(p.fixed, 0) AS BIGINT) AS repaired_instance_rows
FROM evaluation_runs r LEFT JOIN per_run p ON p.evaluation_id = r.evaluation_id
WHERE r.detailed_results_file_key IS NOT NULL
