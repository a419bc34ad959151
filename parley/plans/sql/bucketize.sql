-- Fixed buckets of int3 with splits -1, 5, 10, 250, 600.
SELECT sample_id, int3, CASE WHEN int3 >= -1 AND int3 < 5 THEN 0 WHEN int3 >= 5 AND int3 < 10 THEN 1
  WHEN int3 >= 10 AND int3 < 250 THEN 2 WHEN int3 >= 250 AND int3 <= 600 THEN 3 END AS bucket
FROM numeric_samples
