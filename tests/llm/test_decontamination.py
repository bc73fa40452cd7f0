"""Tests for retrieval against exhaustive scoring and for detection of leaked items. All benchmarks are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from pagemill.llm import decontamination
from pagemill.llm.batches import RaggedArray, lengths_to_offsets
from pagemill.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_contamination,
)
from pagemill.llm.queries import benchmark_contamination
from pagemill.llm.wand import BlockMaxIndex
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def make_items_df(spark, items):
    return spark.createDataFrame(
        items, "item_id string, question string, answer string"
    )


@pytest.mark.parametrize("block_entries", [1, 8, 1000])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 1.0])
def test_wand_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(1)
    impacts = rng.random((300, 200)) * (
        rng.random((300, 200)) < 1 / np.sqrt(np.arange(1, 201)) ** 1.5
    )
    impacts /= impacts.sum(axis=1, keepdims=True)
    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], block_entries)
    queries = [rng.integers(0, 220, size) for size in rng.integers(0, 90, 400)] + [
        terms[entries == 299]
    ]

    term_ids = index.term_numbers(np.concatenate(queries))
    hits = index.search(
        RaggedArray(term_ids, lengths_to_offsets([len(query) for query in queries])),
        threshold,
    )
    scores = np.array([np.isin(np.arange(200), query) for query in queries]) @ impacts.T
    assert sorted(zip(hits.queries, hits.entries)) == list(
        zip(*np.nonzero(scores >= threshold - 1e-9))
    )
    assert len(hits.scores) and hits.scores == pytest.approx(
        scores[hits.queries, hits.entries]
    )


def test_impacts_are_bm25_weights(spark):
    entries = [[1, 2, 2, 3], [2, 4], [1, 2, 5, 5, 5, 6]]
    expected = {}
    for entry_id, words in enumerate(entries):
        weights = {}
        for term, term_freq in Counter(words).items():
            doc_freq = sum(term in other for other in entries)
            saturated_tf = (
                term_freq * 2.2 / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / 4))
            )
            weights[entry_id, term] = (
                math.log(1 + (3 - doc_freq + 0.5) / (doc_freq + 0.5)) * saturated_tf
            )
        expected |= {
            key: weight / sum(weights.values()) for key, weight in weights.items()
        }
    df = spark.createDataFrame(
        [(0, *row) for row in enumerate(entries)],
        "item long, entry long, words array<long>",
    )
    postings = collect_rows(
        decontamination.bm25_postings(df).select("entry", "term", "impact")
    )
    assert {(entry, term): impact for entry, term, impact in postings} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_words", [1_000_000, 1_500])
def test_detects_exact_reformatted_and_edited_items_at_any_offset(spark, index_words):
    rng = random.Random(2)
    items = [
        (
            f"q{n}",
            generate_text(rng, rng.choice([25, 64, 65, 200])),
            generate_text(rng, n % 20),
        )
        for n in range(40)
    ]
    texts, expected = [], []
    for offset in range(200):
        item_id, question, answer = items[offset % len(items)]
        variant = [
            question,
            question.upper().replace(" ", ",\n"),
            make_near_duplicate(rng, question, 1),
        ][offset % 3]
        texts.append(
            f"{generate_text(rng, offset)} {variant} {answer} {generate_text(rng, rng.randrange(3) * 70)}"
        )
        expected.append((offset, item_id))
    texts.append(f"{items[0][1]} {generate_text(rng, 150_000)} {items[1][1]}")
    expected += [(200, "q0"), (200, "q1")]
    scrambled = [" ".join(sorted(question.split())) for _, question, _ in items]
    texts += [
        *EDGE_CASE_TEXTS,
        *scrambled,
        *(generate_text(rng, 500) for _ in range(100)),
    ]

    matches_df = find_contamination(
        documents(spark, texts), make_items_df(spark, items), index_words=index_words
    )
    assert_same_rows(matches_df.select("doc_id", "item_id"), expected)


def test_document_containing_entire_benchmark_matches_every_item(spark):
    rng = random.Random(5)
    items = [
        (f"q{n}", generate_text(rng, 30), generate_text(rng, n % 7))
        for n in range(3000)
    ]
    benchmark_text = "\n".join(f"{question}? {answer}" for _, question, answer in items)
    matches_df = find_contamination(
        documents(spark, [benchmark_text]), make_items_df(spark, items)
    )
    assert_same_rows(
        matches_df.select("item_id", "question_overlap"),
        [(item_id, 1) for item_id, *_ in items],
    )


def test_question_and_answer_are_verified_separately(spark):
    rng = random.Random(3)
    question = generate_text(rng, 30)
    answer = generate_text(rng, 40)
    short_question = generate_text(rng, 6)
    items = [
        ("long", question, answer),
        ("brief", short_question, "42"),
        ("tiny", "ka lo", None),
        ("none", None, None),
    ]
    half_match = " ".join(
        question.split()[:15] + sorted(question.split()[15:], reverse=True)
    )
    texts = [
        f"Q: {question} A: {answer}",
        question,
        answer,
        half_match,
        f"{short_question}? It is 42.",
        f"{short_question}? No idea.",
        "ka lo",
    ]
    matches_df = find_contamination(
        documents(spark, texts), make_items_df(spark, items + items)
    ).drop("score")
    assert_same_rows(
        matches_df,
        [
            (0, "long", 1, 1),
            (1, "long", 1, 0),
            (2, "long", 0, 1),
            (3, "long", 0.5, 0),
            (4, "brief", 1, 1),
        ],
    )


def test_splits_text_into_question_and_answer_before_last_sentence(spark):
    cases = {
        "Üks. Kaks?\nÖö on.": ("Üks. Kaks?", "\nÖö on."),
        "One only. ": ("One only. ", None),
        None: (None, None),
    }
    split_df = decontamination.with_question_and_answer(documents(spark, list(cases)))
    assert_same_rows(split_df.select("question", "answer"), cases.values())


def test_handles_edge_case_rows_conflicting_columns_and_empty_input(spark):
    leaked_text = generate_text(random.Random(4), 20)
    items_df = with_conflicting_columns(
        make_items_df(spark, [(None, leaked_text, None)]), "item", "text"
    )
    docs_df = documents(
        spark,
        [(1, leaked_text), (1, leaked_text), (2, None), (2, None), (None, "clean")],
    )
    docs_df = with_conflicting_columns(docs_df, "score", "found", "item_id")

    report_df = contamination_report(docs_df, items_df).select(
        "doc_id", "contaminated", "answer_overlap"
    )
    assert_same_rows(
        report_df,
        [(1, True, None)] * 2 + [(2, False, None)] * 2 + [(None, False, None)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, items_df),
        collect_rows(docs_df.where("doc_id IS DISTINCT FROM 1")),
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5
    assert contamination_report(docs_df.limit(0), items_df).collect() == []


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, datasets):
    def normalize_text(row):
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_rows(datasets["sample"], "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_rows(datasets["sample"], "documents")
    }
    matches = {
        doc_id: [item_id for item_id, item in items.items() if item in text] or None
        for doc_id, text in texts.items()
    }
    actual = collect_rows(
        benchmark_contamination(spark, datasets["sample"]).select(
            "doc_id", "contaminated", "item_ids"
        )
    )
    assert sorted(actual) == [
        (doc_id, bool(item_ids), item_ids) for doc_id, item_ids in matches.items()
    ] and any(matches.values())
