"""Test SimHash against a pure-Python reference, and the Hamming join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from statistics import mean

import pyarrow as pa
import pytest

from pagemill.llm.simhash import (
    choose_block_count,
    hamming_join,
    hamming_similarity,
    simhash,
    table_masks,
)
from pagemill.llm.words import tokenize_alphanumeric
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_near_duplicate,
    expected_components,
    generate_text,
    with_conflicting_columns,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    votes = [0] * 64
    for word, count in Counter(text.split()).items():
        (word_hash,) = (
            tokenize_alphanumeric(pa.array([word])).counted(7)[0].values.tolist()
        )
        for bit_index in range(64):
            votes[bit_index] += (
                min(len(word.encode()), 7) ** 2
                * count.bit_length()
                * (1 if word_hash >> bit_index & 1 else -1)
            )
    return signed(
        sum(1 << bit_index for bit_index, vote in enumerate(votes) if vote > 0)
    )


def compute_fingerprints(spark, texts):
    return [
        fingerprint
        for _, fingerprint in sorted(
            collect_rows(documents(spark, texts).select("doc_id", simhash("text")))
        )
    ]


def test_simhash_matches_weighted_vote_reference(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, size) for size in (0, 1, 2, 2, 5, 40, 900)]
    assert compute_fingerprints(spark, texts) == [
        reference_simhash(text) for text in texts
    ]


def test_edge_case_fingerprints_depend_only_on_tokens(spark):
    fingerprints = compute_fingerprints(
        spark, [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS), "words, two!"]
    )
    assert (
        fingerprints[:3] == [0, 0, 0]
        and fingerprints[:-1] == fingerprints[-2::-1]
        and fingerprints[-1] == fingerprints[4]
    )


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(2)
    texts = [generate_text(rng, 300) for _ in range(40)]
    pairs = [
        (edits, text, make_near_duplicate(rng, text, edits))
        for text in texts
        for edits in (0, 3, 100)
    ]
    pairs += [(-1, left, right) for left, right in zip(texts, texts[1:])]
    pairs_df = spark.createDataFrame(pairs, "edits int, one string, other string")
    scores = collect_rows(
        pairs_df.select("edits", hamming_similarity(simhash("one"), simhash("other")))
    )
    identical, near, far, unrelated = (
        mean(score for pair_edits, score in scores if pair_edits == edits)
        for edits in (0, 3, 100, -1)
    )
    assert 1 == identical > near > 0.95 > far > 0.7 > 0.58 > unrelated > 0.45


@pytest.mark.parametrize(
    ("radius", "options"), [(0, {}), (3, {}), (5, {"blocks": 7, "block_nodes": 10})]
)
def test_hamming_join_links_each_pair_within_radius_once(spark, radius, options):
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    fingerprints = [
        centre ^ sum(1 << n for n in rng.sample(range(64), rng.randrange(6)))
        for centre in centres * 50
    ]
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count()
        for a, b in combinations(range(len(fingerprints)), 2)
    }
    close_pairs = {
        pair: distance for pair, distance in distances.items() if distance <= radius
    }

    df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    links = hamming_join(df, radius=radius, **options)
    assert_same_rows(
        links.classes(), expected_components(range(len(fingerprints)), close_pairs)
    )
    representative_ids = {
        fingerprints.index(fingerprint) for fingerprint in fingerprints
    }
    assert_same_rows(
        links.pairs(),
        [
            (*pair, 1 - distance / 64)
            for pair, distance in close_pairs.items()
            if representative_ids >= set(pair)
        ],
    )


def test_larger_corpus_uses_more_tables_with_longer_keys():
    assert [
        len(table_masks(3, choose_block_count(3, count)))
        for count in (100, 10**6, 10**11)
    ] == [4, 10, 84]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(1, 7), (1, 7), (1, -99), (2, 6), (3, None), (4, None), (None, 7)]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), "content", "node"
    )
    assert_same_rows(
        hamming_join(df).classes(), [(1, 1, 1), (2, 1, 1), (3, 3, 0), (4, 4, 0)]
    )
    assert hamming_join(df.limit(0)).classes().collect() == []
