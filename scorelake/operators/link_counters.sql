-- Eleven counters of how samples link to runs and metrics, over the metric rows, the run table and the instance
-- rows; the joined counts are the sizes of the result-id and name matches, and their sum.
WITH by_id AS (SELECT count(*) AS n FROM result_id_matches),
     by_name AS (SELECT count(*) AS n FROM name_matches)
SELECT (SELECT count(*) FROM metric_rows) AS aggregate_metrics_total,
       (SELECT count(*) FROM metric_rows WHERE evaluation_result_id IS NOT NULL) AS aggregate_metrics_with_evaluation_result_id,
       (SELECT count(*) FROM evaluation_runs WHERE detailed_results_file_key IS NOT NULL) AS aggregate_runs_with_detailed_results,
       (SELECT count(*) FROM instance_rows) AS instance_rows_total,
       (SELECT count(*) FROM instance_rows WHERE evaluation_result_id IS NOT NULL) AS instance_rows_with_evaluation_result_id,
       (SELECT count(*) FROM instance_rows
         WHERE evaluation_id_validation_status = 'validated_from_detailed_results') AS instance_rows_validated_from_detailed_results,
       (SELECT count(*) FROM instance_rows
         WHERE evaluation_id_validation_status IN ('repaired_from_detailed_results', 'filled_from_detailed_results'))
           AS instance_rows_repaired_via_detailed_results,
       (SELECT count(*) FROM instance_rows
         WHERE evaluation_id_validation_status IN ('payload_only_ambiguous_file_link', 'payload_only_unvalidated',
                                                   'legacy_unvalidated')) AS instance_rows_without_trusted_file_link_validation,
       (SELECT n FROM by_id) AS instance_rows_joined_by_evaluation_result_id,
       (SELECT n FROM by_name) AS instance_rows_joined_by_name_fallback,
       (SELECT n FROM by_id) + (SELECT n FROM by_name) AS instance_rows_joined_to_aggregate
