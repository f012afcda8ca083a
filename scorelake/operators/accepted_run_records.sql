-- Accepted run records: run lines that load as aggregate records (see the rejected-run-lines statement), with
-- the trimmed run and model ids.
WITH parsed AS (
    SELECT line_id, file_path, line_no, batch, landed_at, line,
           regexp_matches(line, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]*$') AS blank,
           json_valid(line) AS valid
    FROM run_lines
),
typed AS (
    SELECT *,
           CASE WHEN valid AND NOT blank THEN json_type(line) END AS top_type,
           CASE WHEN valid AND NOT blank THEN json_type(line, '$.evaluation_id') END AS id_type,
           CASE WHEN valid AND NOT blank THEN
               regexp_replace(json_extract_string(line, '$.evaluation_id'),
                              '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END AS eid,
           CASE WHEN valid AND NOT blank THEN json_type(line, '$.model_info') END AS info_type,
           CASE WHEN valid AND NOT blank THEN json_type(line, '$.model_info.id') END AS model_type,
           CASE WHEN valid AND NOT blank THEN
               regexp_replace(json_extract_string(line, '$.model_info.id'),
                              '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') END AS mid
    FROM parsed
),
accepted AS (
    SELECT * FROM typed
    WHERE NOT blank AND valid AND top_type = 'OBJECT' AND id_type = 'VARCHAR' AND eid <> ''
      AND info_type = 'OBJECT' AND model_type IS NOT NULL AND model_type <> 'NULL' AND mid <> ''
)
SELECT line_id, file_path, line_no, batch, landed_at, line, eid, mid FROM accepted
