-- Every category with its row count.
SELECT category, count(*) AS rows FROM label_store GROUP BY category
