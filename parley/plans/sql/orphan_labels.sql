-- Labelled pairs whose text matches no message; whether trimming would match.
WITH p AS (SELECT DISTINCT message_text, category FROM label_store WHERE category IS NOT NULL AND category <> 'undefined'),
o AS (SELECT * FROM p WHERE message_text NOT IN (SELECT message_text FROM chat_messages WHERE message_text IS NOT NULL))
SELECT message_text, category,
       regexp_replace(message_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') IN (SELECT regexp_replace(message_text, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') FROM chat_messages WHERE message_text IS NOT NULL) AS trimmed_match
FROM o
