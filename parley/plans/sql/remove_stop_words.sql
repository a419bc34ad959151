-- Word tokens without stop words, order and repeats kept.
SELECT path, list_filter(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+'), lambda t: NOT list_contains(['на', 'і', 'в', 'що', 'не', 'та', 'до', 'з', 'як', 'це', 'а', 'у', 'я', 'ти', 'ми', 'вже', 'ще', 'по', 'за', 'від', 'то', 'так', 'бо', 'й', 'чи', 'там', 'тут', 'коли'], lower(t))) AS tokens
FROM chat_messages WHERE message_text IS NOT NULL
