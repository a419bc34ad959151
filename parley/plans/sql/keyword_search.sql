-- The ten best messages for the query terms графік, зустріч, школа.
WITH docs AS (SELECT path, message_text FROM chat_messages WHERE message_text IS NOT NULL),
tok AS (SELECT path, unnest(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')) AS token,
               unnest(generate_series(1, len(regexp_extract_all(message_text, '[\p{L}\p{M}\p{N}]+')))) AS pos FROM docs),
lem AS (SELECT t.path, t.pos, coalesce(f.lemma, t.token) AS lemma FROM tok t LEFT JOIN lemma_forms f ON f.form = t.token),
terms AS (SELECT path, pos, lemma AS term FROM lem WHERE length(lemma) >= 4 AND NOT regexp_matches(lemma, '[0-9]')),
tf AS (SELECT path, term, count(*) AS tf FROM terms GROUP BY path, term),
st AS (SELECT term, count(*) AS df, sum(tf) AS occurrences FROM tf GROUP BY term),
sc AS (SELECT tf.path, tf.term, tf.tf, st.df, st.occurrences,
              tf.tf * ln(((SELECT count(*) FROM docs) + 1.0) / (st.df + 1.0)) AS score
       FROM tf JOIN st USING (term)),
q AS (SELECT DISTINCT coalesce(f.lemma, t.token) AS term
      FROM (SELECT unnest(['графік', 'зустріч', 'школа']) AS token) t LEFT JOIN lemma_forms f ON f.form = t.token),
hits AS (SELECT path, sum(score) AS score FROM sc WHERE term IN (SELECT term FROM q) GROUP BY path)
SELECT rank::INTEGER AS rank, path, score FROM (
  SELECT *, row_number() OVER (ORDER BY round(score, 9) DESC, path COLLATE "C") AS rank FROM hits)
WHERE rank <= 10
