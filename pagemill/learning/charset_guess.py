"""Predict a page's charset from its bytes, using a model trained on pages that declare one."""

from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, concat, expr, lower, when

from pagemill.functions.charsets import meta_charset
from pagemill.learning.classifier import fit_predict_by_cutoff
from pagemill.operators.extraction import select_html, with_charset
from pagemill.scratch import materialize

COMMON_CHARSETS = (
    "utf-8",
    "windows-1257",
    "iso-8859-15",
    "iso-8859-1",
    "windows-1251",
    "koi8-r",
)


def encode_non_ascii_features(codes: np.ndarray) -> np.ndarray:
    """Encode each code above 127 as `2 * code`, plus 1 if it is adjacent to an ASCII letter.

    The adjacency bit distinguishes accented Latin letters, which occur inside ASCII words, from other scripts.
    """
    lowercased = codes | 32
    is_letter = np.concatenate(
        [[False], (lowercased >= ord("a")) & (lowercased <= ord("z")), [False]]
    )
    positions = np.flatnonzero(codes > 127)
    return codes[positions].astype(np.int64) * 2 + (
        is_letter[positions] | is_letter[positions + 2]
    )


def _compute_byte_features(bodies: pa.Array) -> pa.Array:
    """Return the square root of each body's normalized 256-bin non-ASCII feature histogram; null if all ASCII."""

    def featurize(body: pa.Scalar) -> np.ndarray | None:
        feature_ids = (
            encode_non_ascii_features(np.frombuffer(body.as_buffer(), np.uint8)) - 256
        )
        return (
            np.sqrt(
                np.bincount(feature_ids, minlength=256) / len(feature_ids),
                dtype=np.float32,
            )
            if len(feature_ids)
            else None
        )

    return pa.array([featurize(body) for body in bodies], pa.list_(pa.float32()))


def predict_charsets(
    records: DataFrame, cutoff: datetime, labels: Sequence[str] = COMMON_CHARSETS
) -> DataFrame:
    """Return capture_id, label and predicted for non-ASCII HTML captures outside the training set.

    label is the declared charset if it is one of `labels`. Features come from the body only: its
    non-ASCII bytes, whether it is valid UTF-8, and the charset in its `<meta>` tag.
    """
    html_records = with_charset(select_html(records).where("body IS NOT NULL"))
    declared_charset = lower("charset")
    featurized = html_records.select(
        "capture_id",
        "warc_date",
        when(col("declared") & declared_charset.isin(*labels), declared_charset).alias(
            "label"
        ),
        arrow_udf(_compute_byte_features, "array<float>")
        .asNondeterministic()("body")
        .alias("profile"),
        expr("is_valid_utf8(string(body)) AS is_utf8"),
        lower(meta_charset("body")).alias("claimed"),
    )
    captures = materialize(
        featurized.where("profile IS NOT NULL").dropDuplicates(["capture_id"])
    )
    flags = array("is_utf8", *(col("claimed").eqNullSafe(label) for label in labels))
    features = array_to_vector(concat("profile", flags.cast("array<float>")))
    predictions = fit_predict_by_cutoff(
        captures.withColumn("features", features), cutoff, penalty=1e-4
    )
    return predictions.select("capture_id", "label", "predicted")
