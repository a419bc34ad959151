-- Files, chats, days, first and last day and share per sender.
SELECT "user".id AS user_id, count(*) AS files, count(DISTINCT dialog) AS dialogs,
       count(DISTINCT CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END) AS days, min(CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END) AS first_day,
       max(CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END) AS last_day,
       count(*) / (SELECT count(*) FROM chat_messages WHERE "user".id IS NOT NULL)::DOUBLE AS share
FROM chat_messages WHERE "user".id IS NOT NULL GROUP BY "user".id
