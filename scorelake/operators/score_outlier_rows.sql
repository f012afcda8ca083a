-- Outliers: z-score rows whose absolute z exceeds the default threshold of 3.
SELECT * FROM model_zscores WHERE abs(z) > 3
