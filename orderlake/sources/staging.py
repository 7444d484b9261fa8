"""Staged commits to Parquet tables, recoverable after a crash between writes.

A job computes all its output from the current table state and writes it to a staging folder
before modifying any table. If the job fails during the commit, the next run replays the same
staged rows instead of recomputing them from partially written tables.

This provides recovery, not isolation: it assumes a single writer, and readers may see a partial
commit. A job that detects a concurrent write aborts before modifying any table.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from orderlake.operators.keys import anti_join_null_safe
from orderlake.session import run_in_parallel
from orderlake.sources import files
from orderlake.sources.scratch import write_down
from orderlake.sources.table import Table

log = logging.getLogger(__name__)


class ConcurrentChangeError(RuntimeError):
    """Another job modified the tables concurrently. This job wrote nothing and can be retried."""


@dataclass
class CommitState:
    """A table group's commit sequence number, last batch per job, and job metadata (``marks``)."""

    serial: int = 0
    batches: dict[str, str] = field(default_factory=dict)
    marks: dict = field(default_factory=dict)


@dataclass
class _StagedWrite:
    """A pending write to one table and the location of its staged data."""

    table: str
    action: str
    last: bool = False
    emptied: list[str | None] = field(default_factory=list)
    path: str = ""
    schema: dict = field(default_factory=dict)
    rows: int = 0


class ChangeSet:
    """The writes of one job or micro-batch, at most one per table.

    Writes flagged ``last`` start after the others finish, so readers never see an order before
    the rows it references. ``marks`` holds small JSON metadata, such as id high-water marks, that
    is committed with the writes. ``serial`` is the commit sequence number.
    """

    def __init__(self, spark: SparkSession, folder: str, progress: CommitState):
        self.serial = progress.serial
        self.marks = progress.marks
        self._spark = spark
        self._folder = folder
        self._staged: dict[DataFrame, tuple[str, dict]] = {}
        self._writes: list[tuple[_StagedWrite, DataFrame]] = []

    def stage(self, rows: DataFrame, **metrics: Column) -> DataFrame:
        """Eagerly materialize ``rows`` once. The result is readable until the change completes."""
        if rows in self._staged and not metrics:
            return rows
        path = f"{self._folder}/{uuid.uuid4().hex}"
        observation = Observation()
        exprs = [
            expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
        ]
        staged_df = write_down(rows.observe(observation, *exprs), path, self._spark)
        self._staged[staged_df] = path, observation.get
        return staged_df

    def measured(self, staged_df: DataFrame, name: str = "rows"):
        """Return a metric observed during staging, by default the row count."""
        return self._staged[staged_df][1][name]

    def append(self, table: Table, rows: DataFrame, *, last: bool = False) -> None:
        """Append rows. Their keys must be new to the table, as recovery skips existing keys."""
        self._writes.append((_StagedWrite(table.name, "append", last), rows))

    def replace(self, table: Table, rows: DataFrame, *, last: bool = False) -> None:
        """Overwrite the whole table. ``rows`` may be derived from it."""
        self._writes.append((_StagedWrite(table.name, "replace", last), rows))

    def replace_partitions(
        self, table: Table, rows: DataFrame, also: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``also``."""
        rows = self.stage(rows) if also else rows
        partitions_to_clear = set(also) - table.partitions_of(rows) if also else ()
        names = [None if value is None else str(value) for value in partitions_to_clear]
        self._writes.append(
            (_StagedWrite(table.name, "replace_partitions", emptied=names), rows)
        )

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert ``rows`` on the table's key. ``rows`` is evaluated twice.

        Affected partitions are fully rewritten, so this is intended for small aggregates.
        """
        rows = table.schema.conform(rows)
        if partitions := table.partitions_of(rows):
            unchanged_df = anti_join_null_safe(
                table.read_partitions(partitions), rows, *table.schema.key
            )
            self.replace_partitions(table, unchanged_df.unionByName(rows))

    def stage_writes(self) -> list[_StagedWrite]:
        """Stage all writes in parallel. A DataFrame shared by several writes is staged once."""
        dfs = list({df for _, df in self._writes})
        staged_dfs = dict(zip(dfs, run_in_parallel(self._spark, self.stage, dfs)))
        for write, df in self._writes:
            write.path, metrics = self._staged[staged_dfs[df]]
            write.schema, write.rows = df.schema.jsonValue(), metrics["rows"]
        return [write for write, _ in self._writes]


class StagingArea:
    """The staging folder for a group of tables with a single writer."""

    def __init__(
        self, spark: SparkSession, folder: str, group: str, tables: Iterable[Table]
    ):
        self._spark = spark
        self._folder = f"{folder}/staging/{group}"
        self._pending = f"{self._folder}/pending.json"
        self._progress = f"{self._folder}/progress.json"
        self._tables = {table.name: table for table in tables}
        self._own: files.ManagedFolder | None = None

    @contextmanager
    def change(self, job: str, batch_id: str = "") -> Iterator[ChangeSet]:
        """Collect writes in the block, then stage and commit them. Read tables inside the block.

        No table is modified if the block raises or another job has written since it began: ids
        and first-wins deduplication results based on stale data could conflict with the new rows.
        """
        self.recover()
        before = self.progress()
        after = CommitState(
            before.serial + 1, before.batches | {job: batch_id}, deepcopy(before.marks)
        )
        folder = files.ManagedFolder(self._spark, self._folder, job)
        try:
            change = ChangeSet(self._spark, folder.path, after)
            yield change
            writes = change.stage_writes()
            if (
                files.exists(self._spark, self._pending)
                or self.progress().serial != before.serial
            ):
                raise ConcurrentChangeError(
                    f"another job wrote to the tables during {job}"
                )
        except Exception:
            folder.remove()
            raise
        self._own = folder
        manifest = {
            "folder": folder.path,
            "before": asdict(before),
            "progress": asdict(after),
            "writes": [*map(asdict, writes)],
        }
        files.create_text_file(self._spark, self._pending, json.dumps(manifest))
        self._apply(manifest, again=False)

    def recover(self) -> None:
        """Complete the interrupted commit, if there is one."""
        if files.exists(self._spark, self._pending):
            self._apply(
                json.loads(files.read_text_file(self._spark, self._pending)), again=True
            )

    def progress(self) -> CommitState:
        """Return the state as of the last completed commit.

        While a commit is pending, the progress file may be partially written. A job reading during
        the commit, or after a writer crash, gets the previous state from the pending manifest.
        """
        if manifest_json := files.read_text_file_if_exists(self._spark, self._pending):
            return CommitState(**json.loads(manifest_json)["before"])
        if not files.exists(self._spark, self._progress):
            return CommitState()
        return CommitState(
            **json.loads(files.read_text_file(self._spark, self._progress))
        )

    def has_applied(self, job: str, batch_id: str = "") -> bool:
        """Return whether the job's latest commit, in this or an earlier run, was for this batch."""
        self.recover()
        return self.progress().batches.get(job) == batch_id

    def _apply(self, manifest: dict, again: bool) -> None:
        def apply_write(write: _StagedWrite) -> None:
            table = self._tables[write.table]
            df = self._spark.read.schema(StructType.fromJson(write.schema)).parquet(
                write.path
            )
            if write.action == "replace":
                table.replace(df)
            elif write.action == "replace_partitions":
                table.replace_partitions(df)
                for partition in write.emptied:
                    table.clear_partition(partition)
            elif write.rows and again:
                table.append_missing(df)
            elif write.rows:
                table.append(df)

        writes = [_StagedWrite(**write) for write in manifest["writes"]]
        for last in (False, True):
            run_in_parallel(
                self._spark,
                apply_write,
                [write for write in writes if write.last == last],
            )
        files.update_text_file(
            self._spark, self._progress, json.dumps(manifest["progress"])
        )
        files.rename_file(
            self._spark, self._pending, f"{manifest['folder']}/applied.json"
        )
        if self._own and self._own.path == manifest["folder"]:
            self._own.remove()
        else:
            log.warning(
                "completed an earlier run's change; %s is no longer needed",
                manifest["folder"],
            )
