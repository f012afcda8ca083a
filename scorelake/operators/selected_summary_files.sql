-- Summary files selected for conversion: per summary-file board, JSON summaries of 1-4000 bytes under
-- community_results/, without generation or metric dumps, the first row_limit by path (null: all).
SELECT file_id, path, size, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT f.file_id, f.path, f.size, s.row_limit,
           row_number() OVER (PARTITION BY f.source_key ORDER BY f.path, f.file_id) AS rank
    FROM board_files f JOIN board_sources s ON f.source_key = s.source_key
    WHERE s.shape = 'summary_files'
      AND starts_with(f.path, 'community_results/')
      AND ends_with(f.path, '.json')
      AND f.size BETWEEN 1 AND 4000
      AND NOT contains(lower(f.path), '/generations_')
      AND NOT contains(lower(f.path), '/metrics_')
) kept
WHERE row_limit IS NULL OR rank <= row_limit
