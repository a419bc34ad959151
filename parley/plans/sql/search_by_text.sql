-- The three messages most like the default query text, by the cosine of TF-IDF weights over lower-cased lemmas.
WITH texts AS (SELECT path, message_text AS t FROM chat_messages WHERE message_text IS NOT NULL
               UNION ALL SELECT NULL, 'Графік на понеділок: 9:00 - робота'),
tok AS (SELECT path, unnest(regexp_extract_all(lower(t), '[\p{L}\p{M}\p{N}]+')) AS token FROM texts),
tf AS (SELECT path, coalesce(f.lemma, k.token) AS term, count(*) AS tf FROM tok k LEFT JOIN lemma_forms f ON f.form = k.token GROUP BY ALL),
idf AS (SELECT term, ln(((SELECT count(*) FROM texts WHERE path IS NOT NULL) + 1.0) / (count(*) + 1.0)) AS w FROM tf WHERE path IS NOT NULL GROUP BY term),
v AS (SELECT path, term, tf * w AS x FROM tf JOIN idf USING (term)),
q AS (SELECT term, x FROM v WHERE path IS NULL),
s AS (SELECT v.path, sum(v.x * q.x) / sqrt(sum(v.x * v.x)) / (SELECT sqrt(sum(x * x)) FROM q) AS similarity
      FROM v LEFT JOIN q USING (term) WHERE v.path IS NOT NULL GROUP BY v.path),
best AS (SELECT row_number() OVER (ORDER BY round(similarity, 9) DESC, path) AS rank, path, similarity FROM s WHERE similarity > 0)
SELECT rank, path, similarity, message_text FROM best JOIN chat_messages USING (path) WHERE rank <= 3
