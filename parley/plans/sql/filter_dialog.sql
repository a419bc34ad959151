-- Messages of the chat titled 'Мирослава К.', compared case-insensitively.
SELECT path, dialog, message_text FROM chat_messages WHERE lower(dialog) = lower('Мирослава К.')
