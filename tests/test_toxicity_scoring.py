"""Toxicity scores: the same as MLlib's, worked out once per message."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array

from parley.operators import classify as C


def test_scores_equal_the_models_and_are_worked_out_once(spark, capsys):
    # Made-up texts: some words stand only in toxic ones.
    rows = [(f"{'bad' if i % 3 == 0 else 'good'} word{i % 17} text{i}", "toxic" if i % 3 == 0 else "other") for i in range(120)]
    pairs = spark.createDataFrame(rows + [("", "other")], "message_text string, category string")
    model = C.train_toxicity(pairs)
    scored = C.score_toxicity(pairs, model)
    want = dict(model.transform(pairs).select("message_text", vector_to_array("probability")[1]).collect())
    got = dict(scored.select("message_text", "toxicity").collect())
    assert got.keys() == want.keys() and all(abs(got[t] - want[t]) < 1e-12 for t in want)
    C.filter_toxic(scored, 0.5).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_training_rows_are_spread(spark):
    assert C.training_partitions(spark.range(40_000)).rdd.getNumPartitions() == 4
