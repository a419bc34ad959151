-- Features rescaled per slot to [5, 10].
WITH v AS (SELECT * FROM numeric_samples WHERE features IS NOT NULL AND len(features) = 3 AND len(list_filter(features, lambda x: x IS NULL)) = 0),
s AS (SELECT min(features[1]) AS mn1, min(features[2]) AS mn2, min(features[3]) AS mn3, max(features[1]) AS mx1, max(features[2]) AS mx2, max(features[3]) AS mx3 FROM v)
SELECT sample_id, [CASE WHEN mx1 = mn1 THEN 7.5 ELSE 5 + (features[1] - mn1) / (mx1 - mn1) * 5 END, CASE WHEN mx2 = mn2 THEN 7.5 ELSE 5 + (features[2] - mn2) / (mx2 - mn2) * 5 END, CASE WHEN mx3 = mn3 THEN 7.5 ELSE 5 + (features[3] - mn3) / (mx3 - mn3) * 5 END] AS scaled FROM v, s
