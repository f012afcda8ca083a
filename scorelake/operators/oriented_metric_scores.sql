-- Oriented scores: each metric score mapped to 0..1, higher better. With both declared bounds and max > min the
-- score is rescaled, else taken as is; then clamped to [0, 1] and flipped when lower is better. A NULL or NaN
-- score gives 0.5.
WITH scaled AS (
    SELECT evaluation_id, metric_index, score, lower_is_better,
           CASE WHEN min_score IS NOT NULL AND max_score IS NOT NULL AND max_score > min_score
                THEN (score - min_score) / (max_score - min_score) ELSE score END AS p
    FROM metric_rows
)
SELECT evaluation_id, metric_index, score,
       CASE WHEN score IS NULL OR isnan(score) THEN 0.5
            WHEN coalesce(lower_is_better, false) THEN 1 - least(greatest(p, 0.0), 1.0)
            ELSE least(greatest(p, 0.0), 1.0) END AS oriented_score
FROM scaled
