"""Tests for each stage of the corpus pipeline."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from weekwatch.llm.frames import stored
from weekwatch.llm.mixing import Mixture

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LATIN = "abcdefghijklé"
GREEK = "αβγδεζηθ"
PASSAGE = random_text(999, 60, LATIN)
CLEAN_TEXTS = {
    doc_id: random_text(doc_id, 150, GREEK if doc_id % 4 == 3 else LATIN)
    for doc_id in range(60)
}


def make_test_documents() -> list[tuple]:
    texts = CLEAN_TEXTS | {
        100: CLEAN_TEXTS[0],
        101: f"{CLEAN_TEXTS[1]} abc",
        102: f"{random_text(102, 150, LATIN)}<{PASSAGE}",
        103: f"{PASSAGE}>{random_text(103, 150, LATIN)}",
        104: CLEAN_TEXTS[2][:400],
        105: "日本語 だけ",
        106: random_text(106, 100_000, LATIN),
    }
    rows = [
        (n, text, "gr" if "α" in text else "la", f"s{n % 5}" if n % 2 else "hot")
        for n, text in texts.items()
    ]
    rows = [
        (n, text, None if n == 105 else lang, source) for n, text, lang, source in rows
    ]
    rows += [rows[5], *((None, text, None, None) for text in EDGE_CASE_TEXTS[:4])]
    random.Random(0).shuffle(rows)
    return [(*row, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def after(spark) -> dict[str, list]:
    docs = with_extra_columns(
        make_df(spark, make_test_documents(), DOCUMENT_SCHEMA),
        "row score spans position selected decoded",
    )
    input_dtypes, results = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, ""), name)
        results[name] = docs.collect()
    return results


def test_language_id_drops_only_unknown_language_texts(after):
    assert sorted(row.doc_id for row in after["language_id"]) == sorted(
        [*CLEAN_TEXTS, 5, 100, 101, 102, 103, 104, 106]
    )


def test_keeps_one_document_per_duplicate_group(after):
    assert sorted(row.doc_id for row in after["near_duplicates"]) == [
        *CLEAN_TEXTS,
        102,
        103,
        104,
        106,
    ]


def test_keeps_only_first_occurrence_of_repeated_passage(after):
    texts = {row.doc_id: row.text for row in after["repeated_passages"]}
    assert CLEAN_TEXTS.items() <= texts.items() and 104 not in texts
    assert (
        texts[102].endswith(PASSAGE)
        and texts[103] == f">{random_text(103, 150, LATIN)}"
    )
    assert all(row.n_chars == len(row.text) for row in after["repeated_passages"])


def test_downsamples_only_oversized_source(after):
    input_counts, mixed_counts = (
        Counter(row.source for row in after[name])
        for name in ("repeated_passages", "source_mixing")
    )
    # The cap is 21 rows (twice the mean source size). "hot" gets one more as it is scheduled first in the next period.
    assert input_counts["hot"] == 32 and dict(mixed_counts) == {
        **input_counts,
        "hot": 22,
    }


def test_encodes_every_document_in_mixture(after):
    assert sorted(row.doc_id for row in after["bpe_encoding"]) == sorted(
        row.doc_id for row in after["source_mixing"]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in after["bpe_encoding"]
    )
    assert {(row.score, row.decoded) for row in after["bpe_encoding"]} == {
        ("own score", "own decoded")
    }


def test_encoded_mixture_order_follows_target_weights(spark):
    docs = make_df(
        spark,
        [(n, f"text {n}", "la", "web" if n % 2 else "books", 0) for n in range(120)],
        DOCUMENT_SCHEMA,
    )
    mixed = stored(
        corpus_pipeline.mix_to_target_weights(
            spark, docs, "", Mixture({"web": 3, "books": 1})
        ),
        "mixed",
    )
    sources = [
        row.source
        for row in corpus_pipeline.encode_tokens(spark, mixed, "")
        .orderBy("mixture_order")
        .collect()
    ]
    assert Counter(sources) == {"web": 60, "books": 20}
    assert all(abs(sources[:end].count("books") - end / 4) < 1 for end in range(80))


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [None, 4, 4, 5, 6]),
        ("near_duplicates", [None, None, 1, 2, 3, 4, 5]),
        ("repeated_passages", [None, None, 1, 2, 3, 4, 4, 5]),
        ("source_mixing", [None, None, 1, 2, 3, 4, 4, 5, 6]),
        ("bpe_encoding", [None, None, 1, 2, 3, 4, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, stage, kept):
    texts = [
        (None, None),
        (None, CLEAN_TEXTS[0]),
        (1, None),
        (2, ""),
        (3, " \n"),
        *[(4, CLEAN_TEXTS[1])] * 2,
    ]
    rows = [
        (*row, None, None, None)
        for row in (*texts, (5, random_text(5, 40_000)), (6, CLEAN_TEXTS[1]))
    ]
    docs = with_extra_columns(
        make_df(spark, rows, DOCUMENT_SCHEMA),
        "row key token_ids n_tokens round_trips mixture_order",
    )
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert Counter((row.doc_id, row.key) for row in result.collect()) == Counter(
        (n, "own key") for n in kept
    )
    if stage == "bpe_encoding":
        assert result.dtypes[-3:] == [
            ("n_tokens", "bigint"),
            ("round_trips", "boolean"),
            ("mixture_order", "bigint"),
        ]
    else:
        assert result.dtypes == docs.dtypes


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_job_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    make_df(spark, [(doc_id, "text") for doc_id in range(9)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [str(tmp_path), str(tmp_path / "output")]
    stage_calls = []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            stage_calls.append(condition)
            return docs.filter(condition)

        return stage

    failing_condition = "boolean(raise_error('stopped on purpose at ' || doc_id))"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            ("first", make_filter_stage("doc_id < 6")),
            ("second", make_filter_stage(failing_condition)),
        ],
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        corpus_pipeline.main(args)
    corpus_pipeline.STAGES[1] = ("second", make_filter_stage("doc_id > 3"))
    corpus_pipeline.main(args)
    assert stage_calls == ["doc_id < 6", failing_condition, "doc_id > 3"]
    assert capsys.readouterr().out.splitlines() == [
        "first: 6 documents",
        "second: 2 documents",
    ]
