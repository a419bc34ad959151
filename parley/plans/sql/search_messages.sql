-- Non-empty texts containing the (empty) default term, ignoring case.
SELECT path, dialog, message_text FROM chat_messages
WHERE message_text IS NOT NULL AND length(message_text) > 0
  AND contains(lower(message_text), lower(''))
