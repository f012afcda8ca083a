-- The metric table: the metric rows with the columns of the stored table.
SELECT evaluation_id, metric_index, evaluation_name, evaluation_result_id, name_join_id, result_join_id,
       join_key_source, metric_name, metric_kind, lower_is_better, score, source_ref
FROM metric_rows
