-- Linked sample rows: sample records linked to runs through the sample file claims (validated, filled or
-- repaired to the claiming run's id; ambiguous or unmatched files keep their own id), with their status, name and
-- result keys and the file's lookup status, keeping rows whose stored run id, sample id, evaluation name and
-- model id are not blank. Repeated lines are all kept.
WITH linked AS (
    SELECT r.*,
           c.file_link_lookup_status AS lookup,
           c.expected_evaluation_id AS expected,
           CASE
               WHEN c.file_link_lookup_status = 'matched_detailed_results' AND r.original_evaluation_id IS NULL
                   THEN 'filled_from_detailed_results'
               WHEN c.file_link_lookup_status = 'matched_detailed_results' AND r.original_evaluation_id = c.expected_evaluation_id
                   THEN 'validated_from_detailed_results'
               WHEN c.file_link_lookup_status = 'matched_detailed_results' THEN 'repaired_from_detailed_results'
               WHEN c.file_link_lookup_status = 'ambiguous_detailed_results' THEN 'payload_only_ambiguous_file_link'
               ELSE 'payload_only_unvalidated'
           END AS status,
           CASE WHEN c.file_link_lookup_status = 'matched_detailed_results' THEN c.expected_evaluation_id
                ELSE r.original_evaluation_id END AS stored_id,
           'name:' || regexp_replace(lower(r.evaluation_name), '[\s\x0b\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g') AS name_key
    FROM sample_record_rows r LEFT JOIN sample_file_claims c ON c.file_path = r.file_path
),
kept AS (
    SELECT *,
           CASE WHEN evaluation_result_id IS NOT NULL AND evaluation_result_id <> '' THEN evaluation_result_id
                ELSE name_key END AS result_key,
           CASE WHEN evaluation_result_id IS NOT NULL AND evaluation_result_id <> '' THEN 'evaluation_result_id'
                ELSE 'evaluation_name_fallback' END AS key_source
    FROM linked
    WHERE coalesce(regexp_replace(stored_id, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') <> ''
      AND coalesce(sample_id, '') <> '' AND coalesce(evaluation_name, '') <> '' AND coalesce(model_id, '') <> ''
)
SELECT * FROM kept
