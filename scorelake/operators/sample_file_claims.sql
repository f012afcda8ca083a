-- Sample file claims: per distinct sample file path, its link key and the runs of the run table (the view
-- evaluation_runs) that name a file with the same key; the run id when exactly one does.
WITH files AS (
    SELECT file_path,
           regexp_replace(regexp_extract(file_path, '[^/]*$'),
                          '^[\s\x0b\x1c-\x1f\x{85}\p{Z}]+|[\s\x0b\x1c-\x1f\x{85}\p{Z}]+$', '', 'g') AS base
    FROM (SELECT DISTINCT file_path FROM sample_lines)
),
keyed AS (
    SELECT file_path,
           CASE
               WHEN base = '' THEN NULL
               WHEN regexp_matches(base, '(?i)([0-9a-f]{8}-[0-9a-f]{4}-[1-8][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})(?:_samples)?(?:\.jsonl?)?$')
                   THEN 'uuid:' || lower(regexp_extract(base, '(?i)([0-9a-f]{8}-[0-9a-f]{4}-[1-8][0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12})(?:_samples)?(?:\.jsonl?)?$', 1))
               ELSE 'name:' || lower(base)
           END AS file_key
    FROM files
),
claims AS (
    SELECT detailed_results_file_key AS file_key, count(*) AS n, min(evaluation_id) AS only_run
    FROM evaluation_runs
    WHERE detailed_results_file_key IS NOT NULL
    GROUP BY detailed_results_file_key
)
SELECT k.file_path,
       k.file_key,
       CAST(coalesce(c.n, 0) AS BIGINT) AS claiming_runs,
       CASE WHEN c.n = 1 THEN 'matched_detailed_results'
            WHEN c.n > 1 THEN 'ambiguous_detailed_results'
            ELSE 'no_matching_detailed_results' END AS file_link_lookup_status,
       CASE WHEN c.n = 1 THEN c.only_run END AS expected_evaluation_id
FROM keyed k LEFT JOIN claims c ON k.file_key = c.file_key
