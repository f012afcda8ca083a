-- Sample record rows: every sample line that is a JSON object, flattened into typed fields before linking, with
-- its arrival columns. Ids and names are trimmed text (numbers as their text); score and latency only when JSON
-- numbers; token counts are whole numbers, a fraction cut towards zero; is_correct only when a JSON boolean.
WITH parsed AS (
    SELECT line_id, file_path, line_no, batch, landed_at, line,
           NOT regexp_matches(line, '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]*$') AND json_valid(line) AS ok
    FROM sample_lines
),
objects AS (
    SELECT line_id, file_path, line_no, batch, landed_at, line FROM parsed WHERE (CASE WHEN ok THEN json_type(line) END) = 'OBJECT'
)
SELECT line_id,
       file_path,
       line_no,
       batch,
       landed_at,
       nullif(regexp_replace(json_extract_string(line, '$.evaluation_id'), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g'), '') AS original_evaluation_id,
       regexp_replace(json_extract_string(line, '$.sample_id'), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS sample_id,
       regexp_replace(json_extract_string(line, '$.evaluation_name'), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS evaluation_name,
       regexp_replace(json_extract_string(line, '$.model_id'), '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS model_id,
       json_extract_string(line, '$.evaluation_result_id') AS evaluation_result_id,
       CASE WHEN json_type(line, '$.evaluation.score') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.evaluation.score') AS DOUBLE) END AS score,
       CASE WHEN json_type(line, '$.evaluation.is_correct') = 'BOOLEAN'
            THEN json_extract_string(line, '$.evaluation.is_correct') = 'true' END AS is_correct,
       CASE WHEN json_type(line, '$.token_usage.input_tokens') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.token_usage.input_tokens') AS BIGINT) WHEN json_type(line, '$.token_usage.input_tokens') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(line, '$.token_usage.input_tokens') AS DOUBLE)) AS BIGINT) END AS input_tokens,
       CASE WHEN json_type(line, '$.token_usage.output_tokens') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.token_usage.output_tokens') AS BIGINT) WHEN json_type(line, '$.token_usage.output_tokens') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(line, '$.token_usage.output_tokens') AS DOUBLE)) AS BIGINT) END AS output_tokens,
       CASE WHEN json_type(line, '$.performance.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.performance.latency_ms') AS DOUBLE) END AS latency_ms,
       CASE WHEN json_type(line, '$.token_usage.total_tokens') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(line, '$.token_usage.total_tokens') AS BIGINT) WHEN json_type(line, '$.token_usage.total_tokens') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract(line, '$.token_usage.total_tokens') AS DOUBLE)) AS BIGINT) END AS total_tokens,
       CASE WHEN json_type(line, '$.performance.time_to_first_token_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.performance.time_to_first_token_ms') AS DOUBLE) END AS time_to_first_token_ms,
       CASE WHEN json_type(line, '$.interaction_type') = 'VARCHAR' THEN json_extract_string(line, '$.interaction_type') END AS interaction_type
FROM objects
