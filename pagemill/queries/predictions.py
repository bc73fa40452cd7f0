"""Model predictions on a dataset's crawl. Models train on captures before a cutoff and score the rest."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pagemill.learning.change_forecast import forecast_changes
from pagemill.learning.charset_guess import predict_charsets
from pagemill.learning.html_guess import predict_is_html
from pagemill.learning.wrong_charsets import find_wrong_charsets
from pagemill.sources.tables import read_table

TRAINING_CUTOFF = datetime(2016, 11, 1, tzinfo=UTC)


def learn_charsets(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each non-ASCII page's charset from its bytes and return it with the declared charset."""
    return predict_charsets(read_table(spark, data_dir, "http_records"), cutoff)


def learn_html_detection(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether each body is HTML from its bytes and return the result with the content-type label."""
    return predict_is_html(read_table(spark, data_dir, "http_records"), cutoff)


def learn_page_changes(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict whether each recrawled page changed and return the result with the actual outcome."""
    return forecast_changes(read_table(spark, data_dir, "http_records"), cutoff)


def detect_wrong_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that decode incorrectly under their declared charset, with the likely charset and evidence."""
    return find_wrong_charsets(read_table(spark, data_dir, "http_records"))
