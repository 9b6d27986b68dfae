"""Cluster tests for corpus queries that materialize intermediate tables to a checkpoint directory on a shared mount."""

import pytest

from tests.cluster import assert_runs_in_warehouse, assert_runs_on_shared_mount
from tests.llm.corpus import make_df, random_text, write_pages
from weekwatch.llm import queries

MATERIALIZING_QUERIES = [
    queries.document_shards,
    queries.document_languages,
    queries.repeated_passages,
    queries.source_mixture,
    queries.near_duplicate_documents,
    queries.archived_pages,
    queries.embedding_neighbours,
    queries.document_toxicity,
    queries.divergent_sources,
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    # All texts, labels and pages are synthetic test data.
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [f"the {random_text(i % 36, 30)}." for i in range(40)]
    documents = [
        (doc_id, text, "la", f"s{doc_id % 2}") for doc_id, text in enumerate(texts)
    ]
    for table, rows, schema in [
        (
            "documents",
            documents,
            "doc_id bigint, text string, lang string, source string",
        ),
        (
            "labels",
            [(doc_id, doc_id % 2) for doc_id in range(40)],
            "doc_id bigint, toxic int",
        ),
        (
            "embeddings",
            [(vec_id, [1.0, vec_id / 8]) for vec_id in range(40)],
            "vec_id bigint, embedding array<float>",
        ),
    ]:
        make_df(spark, rows, schema).write.parquet(str(data_dir / f"{table}.parquet"))
    write_pages(
        data_dir,
        [
            (doc_id, f"https://example.org/{doc_id}", text)
            for doc_id, text in enumerate(texts)
        ],
    )
    return str(data_dir)


@pytest.mark.parametrize("query", MATERIALIZING_QUERIES)
def test_corpus_query_runs_on_shared_mount(spark, corpus_dir, tmp_path, query):
    assert_runs_on_shared_mount(spark, query, corpus_dir, tmp_path)


NO_CHECKPOINT_QUERIES = [
    queries.archived_pages,
    queries.embedding_neighbours,
    queries.repeated_passages,
    queries.near_duplicate_documents,
    queries.document_toxicity,
    queries.document_shards,
    queries.document_languages,
    queries.source_mixture,
]


@pytest.mark.parametrize("query", NO_CHECKPOINT_QUERIES)
def test_corpus_query_runs_without_checkpoint_dir(spark, corpus_dir, tmp_path, query):
    assert_runs_in_warehouse(spark, query, corpus_dir, tmp_path)
