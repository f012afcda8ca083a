-- Landing quality per batch present in either table: run lines received and rejected; sample lines received; sample
-- rows of the batch by the status their file link gives them (validated, repaired or filled, untrusted), counted
-- before de-duplication among rows with every required field; and sample lines rejected (blank, unparseable, not
-- an object, or missing a required field).
WITH linked AS (
    SELECT r.batch,
           CASE
               WHEN c.file_link_lookup_status = 'matched_detailed_results' AND r.original_evaluation_id IS NULL
                   THEN 'filled_from_detailed_results'
               WHEN c.file_link_lookup_status = 'matched_detailed_results' AND r.original_evaluation_id = c.expected_evaluation_id
                   THEN 'validated_from_detailed_results'
               WHEN c.file_link_lookup_status = 'matched_detailed_results' THEN 'repaired_from_detailed_results'
               WHEN c.file_link_lookup_status = 'ambiguous_detailed_results' THEN 'payload_only_ambiguous_file_link'
               ELSE 'payload_only_unvalidated'
           END AS status,
           coalesce(regexp_replace(CASE WHEN c.file_link_lookup_status = 'matched_detailed_results'
                                        THEN c.expected_evaluation_id ELSE r.original_evaluation_id END,
                                   '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') <> ''
             AND coalesce(r.sample_id, '') <> '' AND coalesce(r.evaluation_name, '') <> ''
             AND coalesce(r.model_id, '') <> '' AS complete
    FROM sample_record_rows r LEFT JOIN sample_file_claims c ON c.file_path = r.file_path
),
sample_counts AS (
    SELECT batch,
           count(*) FILTER (WHERE complete AND status = 'validated_from_detailed_results') AS validated,
           count(*) FILTER (WHERE complete AND status IN ('repaired_from_detailed_results', 'filled_from_detailed_results')) AS fixed,
           count(*) FILTER (WHERE complete AND status IN ('payload_only_ambiguous_file_link', 'payload_only_unvalidated')) AS untrusted,
           count(*) FILTER (WHERE NOT complete) AS incomplete,
           count(*) AS objects
    FROM linked GROUP BY batch
),
run_counts AS (SELECT batch, count(*) AS total FROM run_lines GROUP BY batch),
accepted_counts AS (SELECT batch, count(*) AS accepted FROM accepted_run_records GROUP BY batch),
line_counts AS (SELECT batch, count(*) AS total FROM sample_lines GROUP BY batch),
batches AS (SELECT batch FROM run_lines UNION SELECT batch FROM sample_lines)
SELECT CAST(b.batch AS INTEGER) AS batch,
       CAST(coalesce(r.total, 0) AS BIGINT) AS run_lines_total,
       CAST(coalesce(r.total, 0) - coalesce(a.accepted, 0) AS BIGINT) AS run_lines_rejected,
       CAST(coalesce(l.total, 0) AS BIGINT) AS sample_lines_total,
       CAST(coalesce(s.validated, 0) AS BIGINT) AS sample_rows_validated,
       CAST(coalesce(s.fixed, 0) AS BIGINT) AS sample_rows_fixed,
       CAST(coalesce(s.untrusted, 0) AS BIGINT) AS sample_rows_untrusted,
       CAST(coalesce(l.total, 0) - coalesce(s.objects, 0) + coalesce(s.incomplete, 0) AS BIGINT) AS sample_lines_rejected
FROM batches b
LEFT JOIN run_counts r ON r.batch = b.batch
LEFT JOIN accepted_counts a ON a.batch = b.batch
LEFT JOIN line_counts l ON l.batch = b.batch
LEFT JOIN sample_counts s ON s.batch = b.batch
