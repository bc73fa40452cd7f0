"""Test the classifier chain's accuracy on held-out documents. The offensive words are synthetic."""

import random

import pytest
from pyspark.sql.functions import avg, col, expr

from pagemill.llm import toxicity
from pagemill.llm.queries import read_corpus_table
from pagemill.llm.toxicity import (
    DEFAULT_TOXICITY_THRESHOLD,
    drop_toxic,
    train_chain,
    with_toxicity,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

INSULTS = ["grubnik", "snorfle", "zibbet", "quonk"]


def make_labels_df(spark, rows, *categories):
    return spark.createDataFrame(
        rows, ", ".join(["doc_id long", *(f"{name} int" for name in categories)])
    )


@pytest.fixture(scope="module")
def rude_corpus(spark):
    """Return documents and labels for a corpus where every fifth document contains two insults."""
    rng = random.Random(1)
    texts = [
        f"{generate_text(rng, 60)} {' '.join(rng.sample(INSULTS, 2)) * (n % 5 == 0)}"
        for n in range(600)
    ]
    return documents(spark, texts), make_labels_df(
        spark, [(n, int(n % 5 == 0)) for n in range(600)], "insult"
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_sample(spark, data_root):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    chain = train_chain(docs, labels.where("doc_id % 4 != 0"), ["quality", "toxic"])
    held_out_df = with_toxicity(
        docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), chain
    )
    flagged_rate = avg(
        (col("toxicity.toxic") >= DEFAULT_TOXICITY_THRESHOLD).cast("int")
    )
    rates = dict(collect_rows(held_out_df.groupBy("toxic").agg(flagged_rate)))
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_rare_category_benefits_from_earlier_classifier(spark, rude_corpus):
    """No document labelled for the second category contains the last insult, so its signal must come from the chain."""
    docs, labels = rude_corpus
    severe_labels = labels.join(docs, "doc_id").withColumn(
        "severe", expr("if(contains(text, 'quonk'), NULL, insult)")
    )

    def predict_severe_probability(categories):
        scored_df = with_toxicity(
            documents(spark, ["ka lo quonk"]),
            train_chain(docs, severe_labels, categories),
        )
        return scored_df.first().toxicity.severe

    assert predict_severe_probability(
        ["insult", "severe"]
    ) > 3 * predict_severe_probability(["severe"])


def test_later_models_train_only_on_out_of_fold_probabilities(
    spark, rude_corpus, monkeypatch
):
    """A model can overfit random labels, but its out-of-fold probabilities do not predict them."""
    rng = random.Random(2)
    original_fit = toxicity._fit
    fit_calls = []
    monkeypatch.setattr(
        toxicity, "_fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    labels = make_labels_df(
        spark, [(n, *[rng.randrange(2)] * 2) for n in range(600)], "first", "second"
    )
    chain = train_chain(rude_corpus[0], labels, ["first", "second"])

    texts, out_of_fold_probs, targets = fit_calls[-1]
    in_sample_probs = chain.models["first"].probabilities(
        texts, out_of_fold_probs[:, :0]
    )
    assert (
        ((in_sample_probs > 0.5) == targets).mean()
        > 0.9
        > 0.6
        > ((out_of_fold_probs[:, 0] > 0.5) == targets).mean()
    )


@pytest.mark.parametrize(
    ("bounds", "most"), [({"max_examples": 150}, 150), ({"max_features": 20_000}, 220)]
)
def test_training_respects_example_and_feature_limits(
    spark, rude_corpus, monkeypatch, bounds, most
):
    original_fit, training_sizes = toxicity._fit, []
    monkeypatch.setattr(
        toxicity,
        "_fit",
        lambda texts, *args: training_sizes.append(len(texts))
        or original_fit(texts, *args),
    )
    chain = train_chain(*rude_corpus, ["insult"], **bounds)
    assert 100 < max(training_sizes) <= most
    non_toxic_df = drop_toxic(rude_corpus[0], chain, ["insult"])
    assert_same_rows(
        non_toxic_df.select("doc_id"),
        [(doc_id,) for doc_id in range(600) if doc_id % 5],
    )


def test_handles_edge_case_texts_and_labels_and_conflicting_columns(spark, rude_corpus):
    docs, labels = rude_corpus
    edge_case_labels = make_labels_df(
        spark, [(0, 0), (0, None), (1, None), (None, 1), (9999, 1), (700, 0)], "insult"
    )
    all_docs = docs.union(
        documents(spark, [(700, None), (700, None), (None, "zibbet")])
    )
    chain = train_chain(
        with_conflicting_columns(all_docs, "marks", "lot"),
        labels.union(edge_case_labels),
        ["insult"],
    )

    texts = [*EDGE_CASE_TEXTS, "one", "ka " * 400_000 + "Grubnik, SNORFLE!"]
    df = with_conflicting_columns(documents(spark, texts), "toxicity", "insult")
    assert_same_rows(
        drop_toxic(df, chain, ["insult"]), collect_rows(df.limit(len(texts) - 1))
    )
    assert with_toxicity(df.limit(0), chain).collect() == []


def test_drops_nothing_without_positive_training_examples(spark, rude_corpus):
    docs, labels = rude_corpus
    cases = [
        (docs, labels.limit(0)),
        (docs.limit(0), labels),
        (docs, labels.where("insult = 0")),
    ]
    for train_docs, train_labels in cases:
        chain = train_chain(
            train_docs,
            train_labels.withColumn("other", col("insult")),
            ["other", "insult"],
        )
        assert drop_toxic(docs, chain, ["other", "insult"]).count() == 600
