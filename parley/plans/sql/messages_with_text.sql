-- Messages whose text is not null.
SELECT path, message_text FROM chat_messages WHERE message_text IS NOT NULL
