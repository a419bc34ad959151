-- Stored day, parsed date and validity.
SELECT path, message_date AS raw, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS message_date,
       CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END IS NOT NULL AS valid
FROM chat_messages
