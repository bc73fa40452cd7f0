"""Detect HTML from body bytes, to find pages with a missing or generic content type."""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    decode,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substring,
    transform,
    when,
)

from pagemill.functions.charsets import media_type
from pagemill.learning.classifier import fit_predict_by_cutoff
from pagemill.operators.extraction import filter_http
from pagemill.scratch import materialize

# Media types that do not identify the content format.
GENERIC_MEDIA_TYPES = ("", "application/octet-stream")

_TAG_START_PATTERN = r"<[!?/]?[A-Za-z][A-Za-z0-9]*(?=[\s/>])"


def predict_is_html(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return capture_id, label and predicted for non-empty captures outside the training set.

    label indicates whether the media type contains "html", and is null for generic types. The features
    are the tags found anywhere in the body and its first two bytes (the magic number of binary formats).
    NULs are stripped so that tags in UTF-16 pages also match.
    """
    mime_type = media_type("content_type")
    text = replace(decode("body", "ISO-8859-1"), lit("\0"))
    tags = transform(
        array_distinct(regexp_extract_all(text, lit(_TAG_START_PATTERN), 0)), lower
    )
    featurized = (
        filter_http(records)
        .where("length(body) > 0")
        .select(
            "capture_id",
            "warc_date",
            when(
                ~mime_type.isin(*GENERIC_MEDIA_TYPES), mime_type.contains("html")
            ).alias("label"),
            array_append(tags, F.hex(substring("body", 1, 2))).alias("marks"),
        )
    )
    captures = materialize(featurized.distinct())
    hashing_tf = HashingTF(
        inputCol="marks", outputCol="features", numFeatures=1 << 12, binary=True
    )
    predictions = fit_predict_by_cutoff(
        hashing_tf.transform(captures), cutoff, penalty=1e-3, balanced=True
    )
    return predictions.selectExpr(
        "capture_id", "label", "coalesce(predicted, false) AS predicted"
    )
