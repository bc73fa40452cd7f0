"""Pipeline tests on a corpus seeded with one case per stage. The toxic words and the secret are fake."""

import random

import pytest

import corpus_pipeline
from pagemill.llm import queries
from pagemill.llm.vocabularies import (
    RANKS_FILE,
    build_tiktoken_encoding,
    read_vocabulary,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOC_COUNT = 160


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Return the dataset directory and the expected output text of each retained document, keyed by doc_id."""
    rng = random.Random(1)
    benchmark_item = f"{generate_text(rng, 25)}? {generate_text(rng, 4)}."
    clean = [generate_text(rng, 80) for _ in range(CLEAN_DOC_COUNT)] + EDGE_CASE_TEXTS
    texts = [*clean, f"{clean[0][:90]} password = hunter2hunter2"]
    expected = dict(enumerate([*clean, f"{clean[0][:90]} password = <SECRET>"]))
    texts += [
        clean[1],
        make_near_duplicate(rng, clean[2], 1),
        f"{generate_text(rng, 50)} {benchmark_item} {generate_text(rng, 50)}",
    ]
    toxic_ids = range(len(texts), len(texts) + 40)
    texts += [
        f"{generate_text(rng, 40)} grubnik {generate_text(rng, 40)} snorfle"
        for _ in toxic_ids
    ]
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "en", None, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, 1, 0) for doc_id in range(100)]
        + [(doc_id, 1, 1) for doc_id in toxic_ids[:25]],
        benchmark=[(0, benchmark_item)],
    )
    return folder, expected


def test_each_stage_removes_only_targeted_content(spark, corpus):
    folder, expected = corpus
    encoding = build_tiktoken_encoding(read_vocabulary(None, RANKS_FILE))
    result_df = corpus_pipeline.run(spark, folder).select(
        "doc_id", "token_ids", "n_tokens", "n_chars", "round_trips"
    )
    encoded = {
        doc_id: encoding.encode_ordinary(text or "")
        for doc_id, text in expected.items()
    }
    lengths = {
        doc_id: None if text is None else len(text) for doc_id, text in expected.items()
    }
    assert sorted(collect_rows(result_df)) == [
        (doc_id, ids, len(ids), lengths[doc_id], True)
        for doc_id, ids in encoded.items()
    ]


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, corpus, name, stage):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None,) * 5] * 2
    docs_df = spark.createDataFrame(rows, queries.CORPUS_TABLES["documents"])
    docs_df = with_conflicting_columns(
        docs_df, "toxicity", "component_id", "score", "secrets", "tokens", "decoded"
    )
    result_df = stage(spark, docs_df, corpus[0])
    assert name == "tokens" or result_df.dtypes == docs_df.dtypes
    passthrough_columns = [
        column
        for column in docs_df.columns
        if column in result_df.columns and column != "n_chars"
    ]
    assert len(passthrough_columns) >= len(docs_df.columns) - 2
    assert_same_rows(
        result_df.select(passthrough_columns),
        collect_rows(docs_df.select(passthrough_columns)),
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.resharded_documents,
        queries.secret_spans,
        queries.jaccard_components,
        queries.url_verdicts,
        queries.benchmark_contamination,
        queries.token_round_trip,
        queries.page_main_texts,
        queries.toxicity_scores,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
