-- Index back to its color.
WITH idx AS (SELECT color, (row_number() OVER (ORDER BY count(*) DESC, color COLLATE "C") - 1)::DOUBLE AS "index",
                 count(*) AS rows FROM lab_samples WHERE color IS NOT NULL GROUP BY color) SELECT "index", color AS label FROM idx
