-- Titles, their folder slugs, hidden and colliding slugs.
WITH t AS (SELECT dialog, replace(replace(replace(replace(dialog, ' ', '_'), '/', '_'), '|', '_'), ':', '') AS slug, count(*) AS messages FROM chat_messages
           WHERE dialog IS NOT NULL GROUP BY dialog)
SELECT dialog, slug, (starts_with(slug, '_') OR starts_with(slug, '.')) AS hidden,
       (count(*) OVER (PARTITION BY slug)) > 1 AS collides, messages FROM t
