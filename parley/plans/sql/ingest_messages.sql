-- Every non-empty message, shaped for the archive.
SELECT path, replace(replace(replace(replace(dialog, ' ', '_'), '/', '_'), '|', '_'), ':', '') AS dialog_slug, dialog, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS message_date, message_text,
       "user".id AS sender_id
FROM chat_messages WHERE message_text IS NOT NULL AND length(message_text) > 0
