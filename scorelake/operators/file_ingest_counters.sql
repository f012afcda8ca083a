-- Per sample file counters before de-duplication: linked rows kept, and how many were validated, repaired,
-- filled or left unvalidated, with the file's lookup status; files with no kept row count zero.
WITH counts AS (
    SELECT file_path,
           count(*) AS ingested,
           count(*) FILTER (WHERE status = 'validated_from_detailed_results') AS validated,
           count(*) FILTER (WHERE status = 'repaired_from_detailed_results') AS repaired,
           count(*) FILTER (WHERE status = 'filled_from_detailed_results') AS filled,
           count(*) FILTER (WHERE status IN ('payload_only_ambiguous_file_link', 'payload_only_unvalidated')) AS unvalidated
    FROM linked_sample_rows
    GROUP BY file_path
)
SELECT c.file_path,
       CAST(coalesce(n.ingested, 0) AS BIGINT) AS instance_rows_ingested,
       CAST(coalesce(n.validated, 0) AS BIGINT) AS instance_rows_validated,
       CAST(coalesce(n.repaired, 0) AS BIGINT) AS instance_rows_repaired,
       CAST(coalesce(n.filled, 0) AS BIGINT) AS instance_rows_filled_from_file_link,
       CAST(coalesce(n.unvalidated, 0) AS BIGINT) AS instance_rows_unvalidated,
       c.file_link_lookup_status,
       c.expected_evaluation_id
FROM sample_file_claims c LEFT JOIN counts n ON n.file_path = c.file_path
