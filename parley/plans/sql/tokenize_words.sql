-- Word tokens of every message with text.
SELECT path, regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+') AS tokens FROM chat_messages WHERE message_text IS NOT NULL
