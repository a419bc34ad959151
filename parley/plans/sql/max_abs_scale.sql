-- Features divided by each slot's largest absolute value.
WITH v AS (SELECT * FROM numeric_samples WHERE features IS NOT NULL AND len(features) = 3 AND len(list_filter(features, lambda x: x IS NULL)) = 0),
s AS (SELECT max(abs(features[1])) AS a1, max(abs(features[2])) AS a2, max(abs(features[3])) AS a3 FROM v)
SELECT sample_id, [CASE WHEN a1 = 0 THEN 0.0 ELSE features[1] / a1 END, CASE WHEN a2 = 0 THEN 0.0 ELSE features[2] / a2 END, CASE WHEN a3 = 0 THEN 0.0 ELSE features[3] / a3 END] AS scaled FROM v, s
