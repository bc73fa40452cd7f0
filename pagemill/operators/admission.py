"""Admission policy that determines which incoming archives the streaming job ingests."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from pagemill.functions import dates

# Marker that `hadoop fs -put` adds to a file name while the upload is in progress.
UPLOAD_MARKER = "COPYING"

# Decisions that cause a fully uploaded archive to be skipped.
AGE_SKIP_REASONS = ("before_start", "too_old")


def is_uploading(marker: str = UPLOAD_MARKER) -> Column:
    """Check whether file_path contains the upload marker in its file name or any directory name."""
    return col("file_path").contains(marker)


@dataclass(frozen=True)
class AdmissionPolicy:
    """Admission rules for incoming archives.

    start: files modified before this time belong to a previous job and are skipped. None disables the cutoff.
    max_age: maximum time between a file's modification and its arrival. None disables the limit.
    """

    start: datetime | None = None
    max_age: timedelta | None = timedelta(seconds=600)
    upload_marker: str = UPLOAD_MARKER

    def decide(self, arrivals: DataFrame) -> DataFrame:
        """Add the decision (`uploading`, `before_start`, `too_old` or `taken`) and age_seconds columns."""
        decision = when(is_uploading(self.upload_marker), "uploading")
        if self.start is not None:
            decision = decision.when(col("modified_at") < self.start, "before_start")
        if self.max_age is not None:
            max_age_micros = self.max_age // timedelta(microseconds=1)
            decision = decision.when(
                dates.micros_between("modified_at", "arrived_at") > max_age_micros,
                "too_old",
            )
        age_seconds = dates.seconds_between("modified_at", "arrived_at")
        return arrivals.withColumns(
            {"decision": decision.otherwise("taken"), "age_seconds": age_seconds}
        )
