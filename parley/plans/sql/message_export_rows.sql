-- Messages with a known sender, projected for export.
SELECT path, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS message_date, message_text, "user".first_name AS first_name
FROM chat_messages WHERE "user" IS NOT NULL
