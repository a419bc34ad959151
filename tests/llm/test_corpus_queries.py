"""The corpus queries and the pipeline over whole input folders, empty ones included."""

import os
import zlib

import pytest

import corpus_pipeline
from parley.llm import queries

TABLES = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id string, text string",
    "pages": "page_id long, url string, html string",
}
QUERIES = [queries.document_quality, queries.token_file_index, queries.bpe_round_trip, queries.benchmark_leaks, queries.page_captures, queries.license_labels,
           queries.toxicity_scores, queries.near_duplicate_documents, queries.repeated_passages, queries.text_likelihoods, queries.infilling_texts]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run], ids=lambda q: q.__name__)
def test_empty_tables_have_empty_results(spark, empty, query):
    assert query(spark, empty).count() == 0


def test_toxicity_predicts_from_scores_and_holds_out_a_third(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for row in queries.toxicity_scores(spark, folder).collect():
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.7)
