"""Replay a stored table as a stream, ordered by one of its timestamp columns."""

from __future__ import annotations

import sys
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, percentile_approx

from orderlake.functions.times import timestamp_literal
from orderlake.sources.files import HIGH_COMPRESSION_CODEC
from orderlake.sources.messages import MessageFolder
from orderlake.sources.scratch import create_scratch_folder
from orderlake.streaming.job import StreamJob


class Replay:
    """Writes rows to an inbox folder in consecutive ranges of the ``clock`` timestamp column.

    The file source reads files in write order, which is unrelated to a stored table's event
    times. Here each range is fully written before it is read, so each micro-batch covers the
    next time range. Rows with a null timestamp come first.
    """

    def __init__(self, rows: DataFrame, clock: str):
        self.inbox = create_scratch_folder(rows.sparkSession, "replay")
        self._rows = rows
        self._clock = coalesce(clock, timestamp_literal(date.min))
        self._delivered_until: date = date.min

    def stream(self) -> DataFrame:
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self.inbox
        )

    def messages(self) -> MessageFolder:
        """Return the inbox as a source. A range's files are unordered, so they share one batch."""
        return MessageFolder(
            self.inbox, options={"maxBytesPerTrigger": str(sys.maxsize)}
        )

    def deliver(self, until: date | None = None) -> None:
        """Write rows from the previous cutoff to ``until`` (exclusive), or all remaining rows."""
        in_range = self._clock >= timestamp_literal(self._delivered_until)
        if until:
            in_range &= self._clock < timestamp_literal(until)
            self._delivered_until = until
        self._rows.filter(in_range).write.mode("append").parquet(
            self.inbox, compression=HIGH_COMPRESSION_CODEC
        )

    def run(self, job: StreamJob, batches: int) -> None:
        """Replay all rows through a job in roughly equal micro-batches, restarting it for each."""
        quantiles = [i / batches for i in range(1, batches)]
        cutoffs = (
            self._rows.agg(percentile_approx(self._clock, quantiles)).first()[0]
            if quantiles
            else []
        )
        for until in [*(cutoffs or []), None]:
            self.deliver(until)
            job.drain(self.stream())
