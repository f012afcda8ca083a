-- Rejected run lines: the first reason that applies to each line that cannot be loaded as an aggregate record.
-- White space is Unicode white space plus the ASCII separators 0x1c-0x1f, as in the Spark job.
WITH parsed AS (
    SELECT line_id, file_path, line_no, line,
           regexp_matches(line, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]*$') AS blank,
           json_valid(line) AS valid
    FROM run_lines
),
typed AS (
    SELECT *,
           CASE WHEN valid AND NOT blank THEN json_type(line) END AS top_type,
           CASE WHEN valid AND NOT blank THEN json_type(line, '$.evaluation_id') END AS id_type,
           CASE WHEN valid AND NOT blank THEN json_extract_string(line, '$.evaluation_id') END AS id_text,
           CASE WHEN valid AND NOT blank THEN json_type(line, '$.model_info') END AS info_type,
           CASE WHEN valid AND NOT blank THEN json_type(line, '$.model_info.id') END AS model_type,
           CASE WHEN valid AND NOT blank THEN json_extract_string(line, '$.model_info.id') END AS model_text
    FROM parsed
),
classified AS (
    SELECT line_id, file_path, line_no,
           CASE
               WHEN blank THEN 'blank_line'
               WHEN NOT valid THEN 'invalid_json'
               WHEN top_type <> 'OBJECT' THEN 'not_object'
               WHEN id_type IS DISTINCT FROM 'VARCHAR'
                    OR regexp_matches(id_text, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]*$') THEN 'missing_evaluation_id'
               WHEN info_type IS DISTINCT FROM 'OBJECT' OR model_type IS NULL OR model_type = 'NULL'
                    OR regexp_matches(model_text, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]*$') THEN 'missing_model_id'
           END AS reason
    FROM typed
)
SELECT line_id, file_path, line_no, reason FROM classified WHERE reason IS NOT NULL
