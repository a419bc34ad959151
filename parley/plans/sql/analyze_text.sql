-- Position-tagged lower-cased word tokens (the standard analyzer).
WITH d AS (SELECT path, regexp_extract_all(lower(message_text), '[\p{L}\p{M}\p{N}]+') AS t FROM chat_messages WHERE message_text IS NOT NULL)
SELECT path, (unnest(generate_series(0, len(t) - 1)))::INTEGER AS pos, unnest(t) AS token FROM d WHERE len(t) > 0
