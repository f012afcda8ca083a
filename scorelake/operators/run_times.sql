-- Typed run times: retrieval and evaluation times read as epoch seconds with an optional fraction, or as ISO-8601
-- with 'Z' or an offset, in UTC (other text gives NULL); ingest time is the winning line's landing time.
SELECT evaluation_id,
       CASE WHEN regexp_matches(trim(coalesce(json_extract_string(line, '$.retrieved_timestamp'), '')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN
               make_timestamp(TRY_CAST(TRY_CAST(trim(coalesce(json_extract_string(line, '$.retrieved_timestamp'), '')) AS DECIMAL(24,6)) * 1000000 AS BIGINT))
           WHEN regexp_matches(trim(coalesce(json_extract_string(line, '$.retrieved_timestamp'), '')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN
               CAST(TRY_CAST(trim(coalesce(json_extract_string(line, '$.retrieved_timestamp'), '')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      END AS retrieved_at,
       CASE WHEN regexp_matches(trim(json_extract_string(line, '$.evaluation_timestamp')), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN
               make_timestamp(TRY_CAST(TRY_CAST(trim(json_extract_string(line, '$.evaluation_timestamp')) AS DECIMAL(24,6)) * 1000000 AS BIGINT))
           WHEN regexp_matches(trim(json_extract_string(line, '$.evaluation_timestamp')), '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$') THEN
               CAST(TRY_CAST(trim(json_extract_string(line, '$.evaluation_timestamp')) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP)
      END AS evaluation_timestamp,
       CAST(landed_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS ingested_at
FROM winning_run_records
