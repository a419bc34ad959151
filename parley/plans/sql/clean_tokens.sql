-- Cleaned lemma tokens (length at least 4, no ASCII digit).
WITH docs AS (SELECT path, message_text FROM chat_messages WHERE message_text IS NOT NULL),
tok AS (SELECT path, unnest(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')) AS token,
               unnest(generate_series(1, len(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')))) AS pos FROM docs),
lem AS (SELECT t.path, t.pos, coalesce(f.lemma, t.token) AS lemma FROM tok t LEFT JOIN lemma_forms f ON f.form = t.token),
terms AS (SELECT path, pos, lemma AS term FROM lem WHERE length(lemma) >= 4 AND NOT regexp_matches(lemma, '[0-9]'))
SELECT d.path, coalesce(c.tokens, []::VARCHAR[]) AS tokens FROM docs d
LEFT JOIN (SELECT path, list(term ORDER BY pos) AS tokens FROM terms GROUP BY path) c USING (path)
