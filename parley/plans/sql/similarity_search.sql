-- Exact three nearest embeddings by cosine similarity.
WITH v AS (SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings
           WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
             AND list_sum(list_transform(embedding, lambda x: x * x)) > 0),
p AS (SELECT a.vec_id, b.vec_id AS neighbor_id,
             list_dot_product(a.e, b.e) / (sqrt(list_dot_product(a.e, a.e)) * sqrt(list_dot_product(b.e, b.e))) AS cosine
      FROM v a JOIN v b ON a.vec_id <> b.vec_id AND len(a.e) = len(b.e)),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id) AS rank FROM p)
SELECT vec_id, rank::INTEGER AS rank, neighbor_id, cosine FROM r WHERE rank <= 3
