-- Labelled texts with two or more categories.
SELECT message_text, list_sort(list(DISTINCT category)) AS categories, count(*) AS n_rows
FROM label_store WHERE category IS NOT NULL AND category <> 'undefined' GROUP BY message_text HAVING count(DISTINCT category) >= 2
