"""Predict whether a page will have changed when it is fetched again, for recrawl scheduling."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pagemill.functions import dates
from pagemill.learning.classifier import fit_predict_by_cutoff
from pagemill.operators.history import build_capture_histories
from pagemill.scratch import materialize

# Changes are modeled as a Poisson process, with a prior of 0.5 changes per 10 days for each address.
# A change is assumed to occur at the midpoint of the interval in which it was detected.
_EXPECTED_CHANGES = "gap_days * (changes + 0.5) / (watched_days + 10)"

_FEATURES = (
    "ln(expected_changes + 0.01)",
    "1 - exp(-expected_changes)",
    "ln(gap_days + 0.1)",
    "ln((changes + 0.5) / (checks - changes + 0.5))",
    "1 / (checks + 1)",
    "double(endswith(address, '::/::null'))",
    "double(endswith(address, '::null'))",
)


def _build_recapture_examples(records: DataFrame) -> DataFrame:
    """Return every capture after an address's first, with statistics from that address's earlier captures."""
    histories = (
        build_capture_histories(records, "warc_date")
        .with_columns(
            gap_days=dates.seconds_between("previous_at", "warc_date")
            / dates.SECONDS_PER_DAY
        )
        .with_columns(
            own_check=expr("int(changed IS NOT NULL)"),
            own_change=expr("int(changed IS TRUE)"),
            own_seconds=expr(
                f"bigint(coalesce(gap_days, 0) * {dates.SECONDS_PER_DAY} / if(changed, 2, 1))"
            ),
        )
        .with_running_sums(
            checks="own_check", changes="own_change", seconds="own_seconds"
        )
    )
    return (
        histories.to_frame()
        .where("changed IS NOT NULL")
        .selectExpr(
            "capture_id",
            "address",
            "warc_date",
            "changed",
            "gap_days",
            "checks - own_check AS checks",
            "changes - own_change AS changes",
            f"(seconds - own_seconds) / {dates.SECONDS_PER_DAY} AS watched_days",
        )
    )


def forecast_changes(records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return capture_id, changed and the predicted change probability for recaptures at or after `cutoff`.

    Features use only the address, the fetch time and the address's earlier captures.
    """
    recaptures = _build_recapture_examples(records).withColumn(
        "expected_changes", expr(_EXPECTED_CHANGES)
    )
    examples = materialize(
        recaptures.selectExpr(
            "capture_id",
            "warc_date",
            "changed AS label",
            f"array({', '.join(_FEATURES)}) AS values",
        )
    )
    predictions = fit_predict_by_cutoff(
        examples.withColumn("features", array_to_vector("values")), cutoff, penalty=3e-3
    )
    # Round off floating-point noise that depends on the order in which the tasks' partial sums are merged.
    probability = "round(coalesce(if(predicted, confidence, 1 - confidence), 0.5), 5) AS probability"
    return predictions.selectExpr("capture_id", "label AS changed", probability)
