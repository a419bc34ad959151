-- One sender's messages.
SELECT path, dialog, "user".id AS user_id, message_date, message_text FROM chat_messages
WHERE "user".id = '7300451122'
