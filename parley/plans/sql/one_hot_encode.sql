-- One-hot vectors with the last index dropped.
WITH idx AS (SELECT color, (row_number() OVER (ORDER BY count(*) DESC, color COLLATE "C") - 1)::DOUBLE AS "index",
                 count(*) AS rows FROM lab_samples WHERE color IS NOT NULL GROUP BY color)
SELECT color, list_transform(generate_series(0, (SELECT count(*) FROM idx) - 2),
                             lambda i: CASE WHEN i = "index" THEN 1.0 ELSE 0.0 END) AS one_hot FROM idx
