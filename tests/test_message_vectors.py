"""Message vectors and the search among them."""

from __future__ import annotations

import numpy as np

from parley.operators import classify as C


def test_a_search_works_out_each_vector_once(spark):
    rows = [("a", "red apple pie"), ("b", "red apple"), ("c", ""), ("d", "blue sky")]
    texts = spark.createDataFrame(rows, "path string, message_text string")
    encoder = C.fit_encoder(texts)
    vectors = {r["path"]: np.array(r["embedding"]) for r in C.embed(texts, encoder, 70).collect()}
    assert all(len(v) == 70 for v in vectors.values()) and not vectors["c"].any()
    found = C.nearest_texts(C.embed(texts, encoder, 70), vectors["b"].tolist(), 4)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("xxhash64") == 2  # one for each 64 dimensions
    got = {r["path"]: r["cosine"] for r in found.collect()}
    cosine = lambda a, b: a @ b / np.sqrt((a @ a) * (b @ b))
    assert set(got) == {"a", "b", "d"}
    assert all(abs(got[p] - cosine(vectors[p], vectors["b"])) < 1e-9 for p in got)
