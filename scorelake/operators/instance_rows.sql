-- Instance rows: per (run id, sample id, result key) the linked sample row last in arrival order (landed_at,
-- file_path, line_no, line_id), minus stored rows that a later repaired row names as its copy under the original
-- run id (same sample id, result key and name key).
WITH winners AS (
    SELECT * FROM linked_sample_rows
    QUALIFY row_number() OVER (PARTITION BY stored_id, sample_id, result_key
                               ORDER BY landed_at DESC, file_path DESC, line_no DESC, line_id DESC) = 1
),
removers AS (
    SELECT original_evaluation_id AS target_id, sample_id, result_key, name_key, landed_at, file_path, line_no, line_id
    FROM linked_sample_rows
    WHERE status = 'repaired_from_detailed_results' AND original_evaluation_id <> stored_id
)
SELECT w.stored_id AS evaluation_id, w.sample_id, w.result_key AS result_join_id, w.original_evaluation_id,
       w.status AS evaluation_id_validation_status, w.evaluation_name, w.name_key AS name_join_id,
       w.key_source AS join_key_source, w.model_id, w.score, w.is_correct, w.file_path AS ingest_source_path,
       w.evaluation_result_id, w.input_tokens, w.output_tokens, w.total_tokens, w.latency_ms,
       w.time_to_first_token_ms, w.interaction_type
FROM winners w
WHERE NOT EXISTS (
    SELECT 1 FROM removers d
    WHERE d.target_id = w.stored_id AND d.sample_id = w.sample_id AND d.result_key = w.result_key
      AND d.name_key = w.name_key
      AND (d.landed_at, d.file_path, d.line_no, d.line_id) > (w.landed_at, w.file_path, w.line_no, w.line_id)
)
