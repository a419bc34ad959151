-- Each chat's ten most frequent cleaned terms.
WITH docs AS (SELECT path, message_text FROM chat_messages WHERE message_text IS NOT NULL AND dialog IS NOT NULL),
tok AS (SELECT path, unnest(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')) AS token,
               unnest(generate_series(1, len(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')))) AS pos FROM docs),
lem AS (SELECT t.path, t.pos, coalesce(f.lemma, t.token) AS lemma FROM tok t LEFT JOIN lemma_forms f ON f.form = t.token),
terms AS (SELECT path, pos, lemma AS term FROM lem WHERE length(lemma) >= 4 AND NOT regexp_matches(lemma, '[0-9]')),
per_doc AS (SELECT t.path, m.dialog, t.term, count(*) AS tf FROM terms t JOIN chat_messages m USING (path) GROUP BY ALL),
tot AS (SELECT dialog, term, sum(tf) AS occurrences, count(*) AS documents FROM per_doc GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY dialog ORDER BY occurrences DESC, documents DESC, term COLLATE "C") AS rank FROM tot)
SELECT dialog, rank::INTEGER AS rank, term, occurrences::BIGINT AS occurrences, documents FROM rk WHERE rank <= 10
