-- Missing identifiers and untrusted links: counters over the metric rows and the instance rows.
SELECT (SELECT count(*) FROM metric_rows WHERE evaluation_result_id IS NULL) AS aggregate_metrics_missing_evaluation_result_id,
       (SELECT count(*) FROM metric_rows WHERE metric_id IS NULL) AS aggregate_metrics_missing_metric_id,
       (SELECT count(*) FROM metric_rows WHERE metric_kind IS NULL) AS aggregate_metrics_missing_metric_kind,
       (SELECT count(*) FROM instance_rows WHERE evaluation_result_id IS NULL) AS instance_rows_missing_evaluation_result_id,
       (SELECT count(*) FROM instance_rows
         WHERE evaluation_id_validation_status = 'repaired_from_detailed_results') AS instance_rows_repaired_evaluation_id,
       (SELECT count(*) FROM instance_rows
         WHERE evaluation_id_validation_status = 'filled_from_detailed_results') AS instance_rows_filled_evaluation_id_from_file_link,
       (SELECT count(*) FROM instance_rows
         WHERE evaluation_id_validation_status IN ('payload_only_ambiguous_file_link', 'payload_only_unvalidated',
                                                   'legacy_unvalidated')) AS instance_rows_without_trusted_file_link_validation
