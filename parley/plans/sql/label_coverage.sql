-- The backlog job's four counts.
SELECT (SELECT count(*) FROM chat_messages) AS all_messages,
       (SELECT count(*) FROM chat_messages WHERE "user".id = '7300451122') AS sender_messages,
       (SELECT count(*) FROM label_store WHERE category IS NOT NULL AND category <> 'undefined') AS labelled,
       (SELECT count(*) FROM (SELECT *, 'undefined' AS category FROM (
  SELECT dialog, message_date, message_text, "user".id AS user_id FROM chat_messages
  WHERE "user".id = '7300451122' AND message_text IS NOT NULL
  EXCEPT
  SELECT dialog, message_date, message_text, user_id FROM label_store))) AS backlog
