"""Toxicity classifier chain: one linear model per category, each using earlier models' predictions as features.

Based on Read, Pfahringer, Holmes and Frank, "Classifier Chains for Multi-label Classification" (2011).
Later models are trained on out-of-fold probabilities from the earlier ones. These are as uncertain as the
probabilities seen at inference time, whereas in-sample predictions would leak labels and be overweighted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from pagemill.llm.batches import (
    RaggedArray,
    lengths_to_offsets,
    make_chunked_udf,
    sanitize_text,
)
from pagemill.llm.words import tokenize_alphanumeric, shingles
from pagemill.scratch import ScratchTable

# Toxic texts are rare and regularization shrinks probabilities towards the base rate, so the threshold is below 0.5.
DEFAULT_TOXICITY_THRESHOLD = 0.25

# Length of the word prefix added as a stem feature, so that weights generalize to other inflections.
_STEM_BYTES = 5

# Maximum number of features per model, selected by strength of association with its category.
_MODEL_FEATURES = 1024

_L1_PENALTY, _L2_PENALTY = 1.0, 0.1
_TRAINING_STEPS = 300


def _extract_features(texts: pa.Array) -> RaggedArray:
    """Return 32-bit hashes of each text's distinct words and stems."""
    words = tokenize_alphanumeric(texts)
    hashes = np.column_stack((words.hashes().values, ~words.hashes(_STEM_BYTES).values))
    return RaggedArray(
        hashes.astype(np.int32).ravel(), 2 * words.starts.offsets
    ).distinct()


def _build_examples(texts: pa.Array) -> pa.Array:
    """Return each text's features and `family`, its minimum shingle hash, which near-duplicates usually share."""
    shingle_hashes = shingles(tokenize_alphanumeric(texts).hashes(), 5)
    min_hashes = np.where(
        shingle_hashes.lengths > 0,
        np.append(shingle_hashes.values, 0)[shingle_hashes.offsets[:-1]],
        0,
    )
    return pa.StructArray.from_arrays(
        [_extract_features(texts).to_arrow(), min_hashes], ["features", "family"]
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression over binary text features and the probabilities of earlier categories."""

    features: pd.Index
    weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def probabilities(self, texts: RaggedArray, earlier: np.ndarray) -> np.ndarray:
        margins = _index_features(self.features, texts).sums_of(self.weights)
        return _sigmoid(margins + earlier @ self.earlier_weights + self.bias)


def _index_features(features: pd.Index, texts: RaggedArray) -> RaggedArray:
    """Map each text's feature hashes to indices into `features`, dropping out-of-vocabulary hashes."""
    in_vocabulary = texts.where(
        pc.is_in(texts.values, pa.array(features)).to_numpy(zero_copy_only=False)
    )
    return in_vocabulary.holding(features.get_indexer(in_vocabulary.values))


def _select_top_features(
    texts: RaggedArray, labels: np.ndarray
) -> tuple[pd.Index, np.ndarray]:
    """Return the top chi-square features that occur in at least two texts, and their naive Bayes log ratios."""
    features, doc_freqs = np.unique(texts.values, return_counts=True)
    is_usable = (doc_freqs > 1) & (doc_freqs < len(texts))
    counts = pd.Series(doc_freqs[is_usable], features[is_usable])
    base_rate = labels.mean()
    positive_counts = (
        pd.Series(texts.rows_where(labels).values)
        .value_counts()
        .reindex(counts.index, fill_value=0)
    )
    selected = (
        ((positive_counts - base_rate * counts) ** 2 / (counts * (len(texts) - counts)))
        .nlargest(_MODEL_FEATURES)
        .index
    )
    ratios = (positive_counts[selected] / base_rate + 1) / (
        (counts[selected] - positive_counts[selected]) / (1 - base_rate) + 1
    )
    return selected, np.log(ratios.to_numpy())


def _fit(texts: RaggedArray, earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit an elastic-net logistic regression using accelerated proximal gradient descent.

    Features are scaled by their log ratios (Wang and Manning, "Baselines and Bigrams", ACL 2012), which
    lets a rare but predictive word survive regularization. Earlier probabilities get the same scale as the
    most predictive word; otherwise regularization would always favor word features over them.
    """
    if labels.all() or not labels.any():
        bias = np.inf if labels.any() else -np.inf
        return LinearModel(
            pd.Index([], np.int32), np.zeros(0), np.zeros(earlier.shape[1]), bias
        )
    features, scales = _select_top_features(texts, labels)
    by_text = _index_features(features, texts)
    num_features = len(features)
    by_feature = RaggedArray(
        by_text.rows[np.argsort(by_text.values)],
        lengths_to_offsets(np.bincount(by_text.values)),
    )
    earlier_scale = abs(scales).max(initial=1)
    dense_features = np.column_stack((earlier * earlier_scale, np.ones(len(texts))))

    def compute_margins(weights: np.ndarray, scales: np.ndarray) -> np.ndarray:
        return (
            by_text.sums_of(weights[:num_features] * scales)
            + dense_features @ weights[num_features:]
        )

    def compute_gradient(errors: np.ndarray, scales: np.ndarray) -> np.ndarray:
        return np.concatenate(
            (by_feature.sums_of(errors) * scales, errors @ dense_features)
        )

    # Step sizes come from a diagonal bound on the Hessian, so all weights can safely be updated at once.
    penalty_mask = np.append(np.ones(num_features + earlier.shape[1]), 0)
    step_sizes = 1 / (
        compute_gradient(
            compute_margins(np.ones_like(penalty_mask), abs(scales)), abs(scales)
        )
        / 4
        + _L2_PENALTY
    )
    weights = lookahead = (1 - penalty_mask) * np.log(
        labels.mean() / (1 - labels.mean())
    )
    for step in range(_TRAINING_STEPS):
        gradient = (
            compute_gradient(
                _sigmoid(compute_margins(lookahead, scales)) - labels, scales
            )
            + _L2_PENALTY * penalty_mask * lookahead
        )
        updated = lookahead - step_sizes * gradient
        thresholded = np.sign(updated) * np.maximum(
            abs(updated) - step_sizes * _L1_PENALTY * penalty_mask, 0
        )
        weights, lookahead = thresholded, thresholded + step / (step + 3) * (
            thresholded - weights
        )
    is_nonzero = weights[:num_features] != 0
    word_weights = (weights[:num_features] * scales)[is_nonzero]
    earlier_weights = weights[num_features:-1] * earlier_scale
    return LinearModel(features[is_nonzero], word_weights, earlier_weights, weights[-1])


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, in prediction order. Model size is bounded regardless of training set size."""

    models: dict[str, LinearModel]

    def probabilities(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty; long text is not truncated."""
        schema = ", ".join(f"`{category}` double" for category in self.models)
        return make_chunked_udf(lambda: self._predict, schema)(sanitize_text(text))

    def _predict(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        predictions = np.zeros((len(texts), 0))
        for model in self.models.values():
            predictions = np.column_stack(
                (predictions, model.probabilities(features, predictions))
            )
        return pa.StructArray.from_arrays(list(predictions.T), list(self.models))


def _fit_chain(
    texts: RaggedArray, labels: dict[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit the chain. `labels` holds 1, 0 or NaN per category and text, and `fold_ids` assigns each text to a fold."""
    models, earlier = {}, np.zeros((len(texts), 0))

    def fit_subset(row_mask: np.ndarray, targets: np.ndarray) -> LinearModel:
        train_mask = row_mask & ~np.isnan(targets)
        return _fit(
            texts.rows_where(train_mask), earlier[train_mask], targets[train_mask] > 0
        )

    for category, targets in labels.items():
        models[category] = fit_subset(np.ones(len(texts), bool), targets)
        if len(models) < len(labels):
            out_of_fold = np.empty(len(texts))
            for holdout in (fold_ids == fold for fold in np.unique(fold_ids)):
                out_of_fold[holdout] = fit_subset(~holdout, targets).probabilities(
                    texts.rows_where(holdout), earlier[holdout]
                )
            earlier = np.column_stack((earlier, out_of_fold))
    return ClassifierChain(models)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    doc_id: str = "doc_id",
    text: str = "text",
    *,
    num_folds: int = 3,
    max_examples: int = 20_000,
    max_features: int = 6_000_000,
) -> ClassifierChain:
    """Train a chain on the `categories` columns of `labels`, in order. Labels of 0.5 or more are positive.

    Training uses a deterministic random sample of at most `max_examples` labelled documents, whose distinct word
    and stem counts sum to at most `max_features`. This bounds the data collected to the driver. Near-duplicates
    share a fold and are deduplicated if their labels match. A null label excludes a document from that category
    only, and duplicate labels resolve to the maximum. A category with no labels always gets probability 0.
    """
    if not categories or num_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    binary_labels = array(
        *(
            (F.max(col(name).cast("double")) >= 0.5).cast("double")
            for name in categories
        )
    )
    labelled = (
        labels.groupBy(doc_id)
        .agg(binary_labels)
        .toDF("doc_id", "marks")
        .where("exists(marks, mark -> isnotnull(mark))")
    )
    sample = (
        labelled.withColumn("lot", xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    example = make_chunked_udf(
        lambda: _build_examples, "features array<int>, family long"
    )(sanitize_text("text"))
    joined = (
        docs.select(doc_id, text)
        .toDF("doc_id", "text")
        .join(broadcast(sample), "doc_id")
    )
    featurized = joined.withColumns(
        {"example": example, "number": monotonically_increasing_id()}
    )
    candidates = ScratchTable(
        featurized.selectExpr(
            "number", "marks", "lot", "example.*", "size(example.features) AS size"
        )
    )

    deduplicated = candidates.rows.groupBy("family", "marks").agg(
        F.min(struct("lot", "number", "size")).alias("first")
    )
    cumulative_size = F.sum(col("size") + 1).over(Window.orderBy("lot", "number"))
    selected = (
        deduplicated.select("first.*")
        .withColumn("so_far", cumulative_size)
        .where(col("so_far") <= max_features)
    )
    examples = (
        candidates.rows.join(broadcast(selected), "number", "left_semi")
        .toArrow()
        .sort_by("lot")
    )
    candidates.drop()

    texts, targets = (
        RaggedArray.of_lists(examples[name].combine_chunks())
        for name in ("features", "marks")
    )
    labels_by_category = dict(
        zip(categories, targets.values.reshape(-1, len(categories)).T)
    )
    return _fit_chain(
        texts, labels_by_category, examples["family"].to_numpy() % num_folds
    )


def with_toxicity(
    rows: DataFrame,
    chain: ClassifierChain,
    text: str = "text",
    output: str = "toxicity",
) -> DataFrame:
    """Add a struct column of the chain's per-category probabilities. Duplicate rows are kept."""
    return rows.withColumn(output, chain.probabilities(text))


def drop_toxic(
    rows: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    text: str = "text",
    threshold: float = DEFAULT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows whose predicted probability is below `threshold` for all of the given categories."""
    probabilities = chain.probabilities(text)
    return rows.where(
        array_max(array(*(probabilities[category] for category in categories)))
        < threshold
    )
