-- Features divided by each slot's sample standard deviation.
WITH v AS (SELECT * FROM numeric_samples WHERE features IS NOT NULL AND len(features) = 3 AND len(list_filter(features, lambda x: x IS NULL)) = 0),
s AS (SELECT stddev_samp(features[1]) AS s1, stddev_samp(features[2]) AS s2, stddev_samp(features[3]) AS s3 FROM v)
SELECT sample_id, [CASE WHEN s1 = 0 THEN 0.0 ELSE features[1] / s1 END,
                   CASE WHEN s2 = 0 THEN 0.0 ELSE features[2] / s2 END,
                   CASE WHEN s3 = 0 THEN 0.0 ELSE features[3] / s3 END] AS scaled FROM v, s
