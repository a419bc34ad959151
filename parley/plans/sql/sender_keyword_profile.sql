-- Each sender's ten most characteristic terms by summed TF-IDF over the whole archive.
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
s AS (SELECT sc.path, m."user".id AS user_id, sc.term, sc.score FROM sc JOIN chat_messages m USING (path)
      WHERE m."user".id IS NOT NULL),
t AS (SELECT user_id, term, sum(score) AS score, count(*) AS messages FROM s GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, messages DESC,
                                   term COLLATE "C") AS rank FROM t)
SELECT user_id, rank::INTEGER AS rank, term, score, messages FROM r WHERE rank <= 10
