-- Distinct messages, senders, texts and files per chat and day.
WITH m AS (
  SELECT dialog, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS day, "user".id AS uid, message_text, count(*) AS files
  FROM chat_messages
  WHERE dialog IS NOT NULL AND CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END IS NOT NULL AND message_text IS NOT NULL
  GROUP BY ALL)
SELECT dialog, day, count(*) AS messages, count(DISTINCT uid) AS senders,
       count(DISTINCT message_text) AS texts, sum(files)::BIGINT AS files
FROM m GROUP BY dialog, day
