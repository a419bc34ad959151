-- The typed message table, one row per landed file.
SELECT path, regexp_extract(path, '[^/]*$') AS file_name, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS message_date, message_text, dialog,
       post_author, crawling_date, CASE WHEN lower(is_channel) = 'true' THEN true WHEN lower(is_channel) = 'false' THEN false END AS is_channel,
       CASE WHEN lower(is_group) = 'true' THEN true WHEN lower(is_group) = 'false' THEN false END AS is_group, "user".id AS sender_id
FROM chat_messages
