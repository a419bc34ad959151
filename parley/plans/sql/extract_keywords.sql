-- One sender's messages with cleaned tokens and top-five keywords.
WITH docs AS (SELECT path, message_text FROM chat_messages WHERE message_text IS NOT NULL AND "user".id = '7300451122'),
tok AS (SELECT path, unnest(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')) AS token,
               unnest(generate_series(1, len(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')))) AS pos FROM docs),
lem AS (SELECT t.path, t.pos, coalesce(f.lemma, t.token) AS lemma FROM tok t LEFT JOIN lemma_forms f ON f.form = t.token),
terms AS (SELECT path, pos, lemma AS term FROM lem WHERE length(lemma) >= 4 AND NOT regexp_matches(lemma, '[0-9]')),
tf AS (SELECT path, term, count(*) AS tf FROM terms GROUP BY path, term),
st AS (SELECT term, count(*) AS df, sum(tf) AS occurrences FROM tf GROUP BY term),
sc AS (SELECT tf.path, tf.term, st.occurrences,
              tf.tf * ln(((SELECT count(*) FROM docs) + 1.0) / (st.df + 1.0)) AS score FROM tf JOIN st USING (term)),
rk AS (SELECT path, term, row_number() OVER (PARTITION BY path
           ORDER BY round(score, 9) DESC, occurrences DESC, term COLLATE "C") AS rank FROM sc WHERE score >= 3),
kw AS (SELECT path, list(term ORDER BY rank) AS keywords FROM rk WHERE rank <= 5 GROUP BY path),
tk AS (SELECT path, list(term ORDER BY pos) AS tokens FROM terms GROUP BY path)
SELECT m.path, m.message_date, coalesce(tk.tokens, []::VARCHAR[]) AS tokens,
       coalesce(kw.keywords, []::VARCHAR[]) AS keywords
FROM chat_messages m LEFT JOIN tk USING (path) LEFT JOIN kw USING (path)
WHERE m.message_text IS NOT NULL AND m."user".id = '7300451122'
