-- The run table: each winning run record flattened (file link key from the base name of the declared sample file).
WITH fields AS (
    SELECT evaluation_id AS eid, model_id AS mid, line,
           CASE WHEN json_type(line, '$.detailed_evaluation_results') = 'OBJECT' THEN
               nullif(regexp_replace(json_extract_string(line, '$.detailed_evaluation_results.file_path'),
                                     '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') END AS path,
           CASE WHEN json_type(line, '$.detailed_evaluation_results.total_rows') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(line, '$.detailed_evaluation_results.total_rows') AS INTEGER) END AS total_rows
    FROM winning_run_records
),
named AS (
    SELECT *,
           regexp_replace(regexp_extract(path, '[^/]*$'),
                          '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS base
    FROM fields
)
SELECT eid AS evaluation_id,
       coalesce(json_extract_string(line, '$.schema_version'), '') AS schema_version,
       mid AS model_id,
       json_extract_string(line, '$.model_info.name') AS model_name,
       json_extract_string(line, '$.model_info.developer') AS model_developer,
       json_extract_string(line, '$.source_metadata.source_type') AS source_type,
       json_extract_string(line, '$.eval_library.name') AS eval_library_name,
       path AS detailed_results_file_path,
       CASE
           WHEN path IS NULL OR base = '' THEN NULL
           WHEN regexp_matches(base, '(?i)([0-9a-f]{8}-[0-9a-f]{4}-[1-8][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})(?:_samples)?(?:\.jsonl?)?$')
               THEN 'uuid:' || lower(regexp_extract(base, '(?i)([0-9a-f]{8}-[0-9a-f]{4}-[1-8][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})(?:_samples)?(?:\.jsonl?)?$', 1))
           ELSE 'name:' || lower(base)
       END AS detailed_results_file_key,
       total_rows AS detailed_results_total_rows
FROM named
