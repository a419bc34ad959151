-- Keyword rows per month and term with their mean score.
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
rk AS (SELECT path, term, score, row_number() OVER (PARTITION BY path
           ORDER BY round(score, 9) DESC, occurrences DESC, term COLLATE "C" ASC) AS rank
       FROM sc WHERE score >= 3),
days AS (SELECT path, CASE WHEN regexp_full_match(message_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(message_date, '%Y-%m-%d')::DATE END AS day FROM chat_messages)
SELECT date_trunc('month', day)::DATE AS month, term, count(*) AS messages, avg(score) AS mean_score
FROM rk JOIN days USING (path) WHERE rank <= 5 AND day IS NOT NULL GROUP BY ALL
