-- The instance table: the instance rows with the columns of the stored table.
SELECT evaluation_id, sample_id, result_join_id, original_evaluation_id, evaluation_id_validation_status,
       evaluation_name, name_join_id, join_key_source, model_id, score, is_correct, ingest_source_path
FROM instance_rows
