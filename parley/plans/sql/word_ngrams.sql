-- Bigrams and trigrams after stop-word removal.
WITH s AS (SELECT path, list_filter(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+'), lambda t: NOT list_contains(['на', 'і', 'в', 'що', 'не', 'та', 'до', 'з', 'як', 'це', 'а', 'у', 'я', 'ти', 'ми', 'вже', 'ще', 'по', 'за', 'від', 'то', 'так', 'бо', 'й', 'чи', 'там', 'тут', 'коли'], lower(t))) AS b
           FROM chat_messages WHERE message_text IS NOT NULL)
SELECT path, CASE WHEN len(b) >= 2 THEN list_transform(generate_series(1, len(b) - 1), lambda i: array_to_string(b[i:i + 1], ' ')) ELSE []::VARCHAR[] END AS bigrams,
             CASE WHEN len(b) >= 3 THEN list_transform(generate_series(1, len(b) - 2), lambda i: array_to_string(b[i:i + 2], ' ')) ELSE []::VARCHAR[] END AS trigrams FROM s
