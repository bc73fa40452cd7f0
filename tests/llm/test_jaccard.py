"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from pagemill.llm import jaccard
from pagemill.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from pagemill.llm.queries import read_equivalent_sql, jaccard_components
from pagemill.sources.tables import table_path
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    expected_components,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def expected_similar_pairs(shingle_sets, threshold):
    non_empty = [
        (doc_id, shingles) for doc_id, shingles in enumerate(shingle_sets) if shingles
    ]
    scores = {
        (a, b): Fraction(len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(non_empty, 2)
    }
    return {
        pair: float(score)
        for pair, score in scores.items()
        if score >= Fraction(str(threshold))
    }


@pytest.fixture(scope="module")
def texts():
    """Return clusters of short to long texts with a shared footer, an edit chain, exact duplicates and edge cases."""
    rng = random.Random(4)
    footer = generate_text(rng, 6)
    chain = [generate_text(rng, 120)]
    bases = [
        f"{generate_text(rng, size)} {footer * (size > 9)}"
        for size in (1, 2, 3, 4, 6, 9, 14, 30, 60, 200, 700)
    ]
    variants = [
        make_near_duplicate(rng, base, rng.randrange(2 + len(base) // 150))
        for base in bases
        for _ in range(14)
    ]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], 1))
    all_texts = [
        *variants,
        *chain,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        bases[-1].upper(),
    ]
    return rng.sample(all_texts, len(all_texts))


@pytest.mark.parametrize(
    "options",
    [
        {"words": 5, "threshold": 0.8},
        {"words": 3, "threshold": 0.9, "boundary": 10**6, "block_nodes": 3},
        {"words": 1, "threshold": 0.5, "boundary": 20, "subset_size": 3},
        {"words": 2, "threshold": 0.3, "boundary": 0, "block_nodes": 8},
    ],
    ids=["defaults", "all small", "both kinds", "all large"],
)
def test_finds_each_similar_pair_once_regardless_of_partitioning(spark, texts, options):
    shingle_sets = [shingle_set(text, options["words"]) for text in texts]
    expected = expected_similar_pairs(shingle_sets, options["threshold"])
    result = jaccard_join(documents(spark, texts), **options)

    components = expected_components(range(len(texts)), expected)
    assert_same_rows(
        result.classes(),
        [(doc_id, len(shingle_sets[doc_id]), *rest) for doc_id, *rest in components],
    )
    canonical_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert_same_rows(result.membership(), enumerate(canonical_ids))
    assert_same_rows(
        result.pairs(),
        [
            (a, b, score)
            for (a, b), score in expected.items()
            if a in canonical_ids and b in canonical_ids
        ],
    )


def test_large_cluster_is_tiled_without_a_row_per_pair(spark):
    rng = random.Random(5)
    base = generate_text(rng, 150)
    result = jaccard_join(
        documents(spark, [f"{base} {i}" for i in range(600)]), block_nodes=100
    )
    tile_sizes = [
        size
        for *_, size in collect_rows(
            result.tiles.groupBy("group", "low_block", "high_block").count()
        )
    ]
    assert max(tile_sizes) < 260 and sum(tile_sizes) < 600 * 8
    assert_same_rows(
        result.classes().select("component_id", "n_links"), [(0, 599)] * 600
    )


def test_counts_links_in_dense_cluster_without_comparing_all_pairs(spark, monkeypatch):
    """Only the 12 more heavily edited variants need pairwise comparison. Every tenth text is duplicated."""
    rng = random.Random(8)
    original_verify = jaccard._verify
    comparisons = spark.sparkContext.accumulator(0)

    def count_and_verify(threshold, tile, candidate_mask):
        comparisons.add(int(candidate_mask.sum()))
        return original_verify(threshold, tile, candidate_mask)

    monkeypatch.setattr(jaccard, "_verify", count_and_verify)
    base = generate_text(rng, 150)
    texts = [
        make_near_duplicate(rng, base, num_edits) for num_edits in [2, 3, 4, 6] * 3
    ] + [f"{base} {i}" for i in range(400)]
    texts += texts[::10]
    expected = expected_components(
        range(len(texts)),
        expected_similar_pairs([shingle_set(text, 5) for text in texts], 0.8),
    )
    assert_same_rows(
        jaccard_join(documents(spark, texts), block_nodes=20)
        .classes()
        .drop("n_shingles"),
        expected,
    )
    assert comparisons.value < 0.3 * 412 * 411 / 2


def test_central_members_are_within_half_the_distance_threshold_inclusive(spark):
    shingle_sets = [
        range(20),
        range(20),
        range(18),
        range(3, 20),
        range(22),
        range(23),
        range(100, 120),
    ]
    rows = [
        (0, 7, node, len(shingles), list(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    rows_without_centre = [(1, 2, 7, 1, [1]), (1, 2, 8, 1, [2])]
    schema = (
        "group long, group_nodes long, node long, n_shingles long, shingles array<long>"
    )
    central_df = jaccard._find_central_members(
        Fraction(4, 5), spark.createDataFrame(rows + rows_without_centre, schema)
    )
    assert_same_rows(central_df.select("node"), [(0,), (1,), (2,), (4,)])


def test_drops_near_duplicates_when_clusters_span_many_blocks(spark, texts):
    components = expected_components(
        range(len(texts)),
        expected_similar_pairs([shingle_set(text, 5) for text in texts], 0.8),
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), block_nodes=1
    ).select("doc_id")
    assert_same_rows(deduplicated_df, {(min_id,) for _, min_id, _ in components})


def test_size_boundary_balances_subset_and_posting_list_costs(spark):
    def compute_boundary(list_length):
        rows = [
            (size, [0] * (size // 5), [0] * (size // 5 + 1), list_length * (size // 5))
            for size in (16, 64, 4096)
        ]
        schema = "n_shingles long, listed array<long>, combined array<long>, list_lengths long"
        return choose_size_boundary(spark.createDataFrame(rows, schema), 2)

    assert [compute_boundary(length) for length in (2, 2_000, 50_000, 10**7)] == [
        0,
        16,
        64,
        64,
    ]


def test_keeps_one_document_per_component_with_edge_case_ids(spark):
    text, other_text = (generate_text(random.Random(seed), 100) for seed in (6, 7))
    rows = [
        (5, text),
        (-3, f"{text} more"),
        (-3, f"{text} more"),
        (8, "zz " + text),
        (8, "a " + other_text),
        (9, other_text),
    ]
    rows += [(None, text), (1, None), (2, None), (3, "")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "place", "component_id", "shingles"
    )
    expected = [
        (-3, f"{text} more"),
        (9, other_text),
        (None, text),
        (1, None),
        (2, None),
        (3, ""),
    ]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, *["clash"] * 4) for row in expected]
    )


def test_empty_input_returns_no_components_or_pairs(spark):
    result = jaccard_join(documents(spark, []))
    assert result.classes().collect() == result.pairs().collect() == []


def test_query_matches_equivalent_sql(spark, datasets):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{table_path(datasets['sample'], 'documents')}'"
        )
        expected = connection.sql(read_equivalent_sql("jaccard_components")).fetchall()
    assert_same_rows(jaccard_components(spark, datasets["sample"]), expected)
