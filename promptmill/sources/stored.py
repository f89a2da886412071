"""Parquet tables with atomic overwrite, append and upsert."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from promptmill.functions.columns import quoted
from promptmill.sources.storage import Folder, checkpoint_and_count, new_checkpoint_path

_COMMIT_COL = "commit_no"
_MERGE_RULE_FILE = "merge_rule.json"
_SOURCE_FILE = "source.txt"
_MIN_CHANGES_TO_COMPACT = 16
_MAX_CHANGES = 512


class StoredTable:
    """A merge-on-read table stored as its latest full snapshot plus subsequent change commits.

    Each write goes to a new numbered directory and becomes visible only once Spark writes its
    ``_SUCCESS`` marker. An interrupted write therefore leaves the table unchanged, and write cost
    depends on the size of the change, not of the table. Files are never deleted; ``obsolete_paths``
    lists the directories that can be removed. Concurrent writers are not supported.

    Without ``key``, new rows are appended. With it, they are upserted: they replace all existing rows
    with the same key, unless the existing rows sort first by ``prefer``, a list of SQL sort expressions.
    The merge rule is persisted with the table, so readers need only the path. ``thin_out`` selects the
    rows to retain during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        prefer: Sequence[str] = (),
        thin_out: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.path = path
        self._thin_out = thin_out
        self._folder = Folder(spark, path)
        requested_rule = {"key": list(key), "prefer": list(prefer)}
        self._rule = (
            json.loads(self._folder.read_note(_MERGE_RULE_FILE))
            if self._folder.has(_MERGE_RULE_FILE)
            else requested_rule
        )
        if key and requested_rule != self._rule:
            raise ValueError(
                f"The table at {path} is merged by {self._rule}, not by {requested_rule}"
            )
        self._snapshots = Folder(spark, f"{path}/snapshots")
        self._changes = Folder(spark, f"{path}/changes")
        self._schema: StructType | None = None

    def version(self) -> int | None:
        """Return the commit number of the latest committed snapshot, or ``None`` if there is none."""
        newest_first = reversed(_list_commit_numbers(self._snapshots))
        return next(
            (
                commit_no
                for commit_no in newest_first
                if _is_committed(self._snapshots, commit_no)
            ),
            None,
        )

    def exists(self) -> bool:
        return self.version() is not None

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._commit(self._snapshots, df, partition_by)

    def add(self, df: DataFrame) -> DataFrame:
        """Append or upsert ``df`` and return the written rows, read back from storage.

        Existing rows are read only if the write triggers a compaction.
        """
        if not self.exists():
            return self.replace(df)
        added = self._commit(self._changes, df)
        if self._changes_outweigh_snapshot():
            self.compact()
        return added

    def add_missing(self, df: DataFrame, id_cols: Sequence[str]) -> None:
        """Add the rows that match no stored row version on ``id_cols``; do nothing if there are none."""
        if self.exists():
            df, n_missing = checkpoint_and_count(
                df.join(self.all_versions(), list(id_cols), "left_anti")
            )
            if not n_missing:
                return
        self.add(df)

    def compact(self) -> None:
        """Merge the change commits into a new snapshot."""
        self.replace(self._thin_out(self.read()))

    def read(self) -> DataFrame:
        """Return the current rows. Only keys that changed since the snapshot are ranked."""
        snapshot, changes = self._load_live()
        key = self._rule["key"]
        prefer = self._rule["prefer"]
        if changes is None or not key:
            return _union_changes(snapshot, changes).drop(_COMMIT_COL)
        changed_keys = changes.select(key)
        if prefer:
            changes = changes.unionByName(snapshot.join(changed_keys, key, "left_semi"))
        order_by = ", ".join([*prefer, f"{_COMMIT_COL} DESC"])
        rank = F.expr(
            f"rank() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
        )
        top_ranked = (
            changes.withColumn("_place", rank).filter("_place = 1").drop("_place")
        )
        unchanged = snapshot.join(changed_keys, key, "left_anti")
        return (
            unchanged.unionByName(top_ranked)
            .select(*map(quoted, snapshot.columns))
            .drop(_COMMIT_COL)
        )

    def all_versions(self) -> DataFrame:
        """Return the current rows and those superseded since the snapshot, using a plain scan with no shuffle."""
        return _union_changes(*self._load_live()).drop(_COMMIT_COL)

    def obsolete_paths(self) -> list[str]:
        """Return the commit directories older than the latest snapshot, which no new reader will open."""
        latest = self.version() or 0
        folders = (self._snapshots, self._changes)
        return [
            f"{folder.path}/{_commit_dir_name(n)}"
            for folder in folders
            for n in _list_commit_numbers(folder)
            if n < latest
        ]

    def _commit(
        self, folder: Folder, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        if self._rule["key"] and not self._folder.has(_MERGE_RULE_FILE):
            self._folder.write_note(_MERGE_RULE_FILE, json.dumps(self._rule))
        commit_no = (
            max(
                _list_commit_numbers(self._snapshots)
                + _list_commit_numbers(self._changes),
                default=0,
            )
            + 1
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{folder.path}/{_commit_dir_name(commit_no)}",
            partitionBy=list(partition_by) or None,
        )
        self._schema = StructType([*df.schema, StructField(_COMMIT_COL, LongType())])
        return self._load(folder, [commit_no]).select(*map(quoted, df.columns))

    def _load(self, folder: Folder, numbers: Sequence[int]) -> DataFrame:
        reader = self.spark.read.option("basePath", folder.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(
            *(f"{folder.path}/{_commit_dir_name(commit_no)}" for commit_no in numbers)
        )

    def _load_live(self) -> tuple[DataFrame, DataFrame | None]:
        version, changes = self._live_commits()
        return self._load(self._snapshots, [version]), (
            self._load(self._changes, changes) if changes else None
        )

    def _live_commits(self) -> tuple[int, list[int]]:
        version = self.version()
        if version is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        newer_commits = (
            commit_no
            for commit_no in _list_commit_numbers(self._changes)
            if commit_no > version
        )
        return version, [
            commit_no
            for commit_no in newer_commits
            if _is_committed(self._changes, commit_no)
        ]

    def _changes_outweigh_snapshot(self) -> bool:
        """Return whether the change commits are large or numerous enough to compact.

        Waiting until they reach the snapshot's size keeps the bytes rewritten proportional to the bytes
        added. The commit count is also capped regardless of size, since every reader must list them.
        """
        version, changes = self._live_commits()
        if len(changes) % _MIN_CHANGES_TO_COMPACT:
            return False
        changed_bytes = sum(
            self._changes.bytes_in(_commit_dir_name(commit_no)) for commit_no in changes
        )
        return len(
            changes
        ) >= _MAX_CHANGES or changed_bytes >= self._snapshots.bytes_in(
            _commit_dir_name(version)
        )


class JobOutput:
    """The output directory for a job's tables.

    Reusing a ``path`` resumes the previous run. Without one, the job starts from scratch in a new
    location under the checkpoint directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self._root = path.rstrip("/") if path else new_checkpoint_path(spark)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(
        self, name: str, key: Sequence[str] = (), prefer: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self._spark, self.path(name), key, prefer)

    def path_for_source(self, name: str, source: str) -> str:
        """Return the path of a reusable artifact built from ``source``.

        The source is recorded on first use; passing a different one later raises ``ValueError``.
        """
        folder = Folder(self._spark, self.path(name))
        source = source.rstrip("/")
        if not folder.has(_SOURCE_FILE):
            folder.write_note(_SOURCE_FILE, source)
        elif (recorded_source := folder.read_note(_SOURCE_FILE)) != source:
            raise ValueError(
                f"{folder.path} was built from {recorded_source}, not from {source}"
            )
        return folder.path


def _commit_dir_name(commit_no: int) -> str:
    return f"{_COMMIT_COL}={commit_no}"


def _list_commit_numbers(folder: Folder) -> list[int]:
    prefix = f"{_COMMIT_COL}="
    return sorted(
        int(name.removeprefix(prefix))
        for name in folder.names()
        if name.startswith(prefix)
    )


def _is_committed(folder: Folder, commit_no: int) -> bool:
    return folder.has(f"{_commit_dir_name(commit_no)}/_SUCCESS")


def _union_changes(snapshot: DataFrame, changes: DataFrame | None) -> DataFrame:
    return snapshot if changes is None else snapshot.unionByName(changes)
