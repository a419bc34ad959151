-- Senders whose record of all files differs from that of the files crawled before 2023-04-01.
WITH dated AS (
  SELECT "user" AS u, coalesce(crawling_date < '2023-04-01 00:00:00.000000', false) AS earlier, crawling_date, path,
    CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS day
  FROM chat_messages WHERE "user".id IS NOT NULL),
whole AS (SELECT u FROM dated QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY day DESC NULLS LAST, crawling_date DESC NULLS LAST, path DESC) = 1),
before AS (SELECT u FROM dated WHERE earlier QUALIFY row_number() OVER (PARTITION BY u.id ORDER BY day DESC NULLS LAST, crawling_date DESC NULLS LAST, path DESC) = 1),
fields AS (SELECT u.id AS id, json_each.key AS field, json_each.value::VARCHAR AS value FROM whole, json_each(to_json(u))),
earlier_fields AS (SELECT u.id AS id, json_each.key AS field, json_each.value::VARCHAR AS value FROM before, json_each(to_json(u))),
changed AS (SELECT f.id, list_sort(list(f.field)) AS changed_fields FROM fields f JOIN earlier_fields e ON e.id = f.id AND e.field = f.field
            WHERE f.value IS DISTINCT FROM e.value GROUP BY f.id)
SELECT id, 'changed' AS change, changed_fields FROM changed
UNION ALL
SELECT u.id, 'new', []::VARCHAR[] FROM whole WHERE u.id NOT IN (SELECT u.id FROM before)
