"""Tables that keep what earlier refreshes left.

Every refresh writes a folder of its own and then one line to a log that says
from when on it counts.  Readers pick the folder by moment.  A write that fails
leaves no line in the log, so the version before it stays the current one, and
later refreshes never touch earlier folders.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LOG_SCHEMA = "refreshed_at bigint, folder string"


def _seconds(moment: datetime) -> int:
    """Seconds since 1970 UTC; a moment without a time zone is UTC."""
    return int((moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)).timestamp())


class VersionedTable:
    """A table with all its versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def log(self) -> DataFrame:
        """``refreshed_at`` (seconds) and ``folder`` of every refresh."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_refreshes")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def last_refresh(self) -> datetime | None:
        last = self.log().agg(F.max("refreshed_at")).first()[0]
        return None if last is None else datetime.fromtimestamp(last, timezone.utc)

    def write(self, table: DataFrame, moments: list[datetime]) -> None:
        """Add a version.  It counts from the first of the ``moments`` on; the
        others are refreshes that found nothing new and share its folder."""
        folder = f"data-{uuid.uuid4().hex}"
        table.write.parquet(f"{self.root}/{folder}")
        lines = self.spark.createDataFrame([(_seconds(m), folder) for m in moments], LOG_SCHEMA)
        lines.coalesce(1).write.mode("append").parquet(f"{self.root}/_refreshes")

    def as_of(self, moment: datetime | None = None) -> DataFrame:
        """The table as the latest refresh at or before ``moment`` left it (the
        current one by default), with that refresh's ``refreshed_at``."""
        known = self.log() if moment is None else self.log().where(F.col("refreshed_at") <= _seconds(moment))
        found = known.orderBy(F.desc("refreshed_at")).first()
        if found is None:
            raise LookupError(f"no refresh of {self.root} at or before {moment}")
        table = self.spark.read.parquet(f"{self.root}/{found.folder}")
        return table.withColumn("refreshed_at", F.timestamp_seconds(F.lit(found.refreshed_at)))
