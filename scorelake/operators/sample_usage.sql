-- Usage of each stored sample from its winning line: token counts, latency, time to first token and interaction
-- type, each NULL when absent or of the wrong JSON type.
SELECT evaluation_id, sample_id, result_join_id, input_tokens, output_tokens, total_tokens, latency_ms,
       time_to_first_token_ms, interaction_type
FROM instance_rows
