"""Merge-on-read upserts on plain Parquet: writers add deltas, readers take the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from histomill.sources.files import COMPLETE_MARKER, Folder, ManagedFolder
from histomill.workspace import materialise

# Compact into a full snapshot after this many commits to keep the read cost bounded.
COMMITS_PER_SNAPSHOT = 16


class TableSnapshot:
    """A materialised, read-only version of an `UpsertTable`."""

    def __init__(self, version: int | None, rows: DataFrame):
        self._version = version
        self._rows = rows

    def latest_version(self) -> int | None:
        """Return the table version at snapshot time, or None if there were no commits."""
        return self._version

    def read(self) -> DataFrame:
        """Return the rows as of the snapshot."""
        return self._rows


class UpsertTable:
    """A single-writer table with one row per key.

    Each commit is a new folder that becomes visible once Spark marks it complete. Nothing is
    modified in place, so commits are atomic even if the writer is interrupted. A long-lived
    writer deletes its own commits once two later snapshots have superseded them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._folder = Folder(spark, path)
        self._schema = f"{schema}, version long"
        self._keys = list(keys)
        self._own_commits: list[ManagedFolder] = []

    def latest_version(self) -> int | None:
        """Return the latest committed version, or None if there are no commits."""
        return max(self._commits(), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or the table as it was just prior to version `before`."""
        return self.read_with_versions(before).drop("version")

    def read_with_versions(self, before: int | None = None) -> DataFrame:
        """Like `read`, but include the ``version`` that last wrote each row."""
        commits = self._since_snapshot(before)
        rows = self._folder.read_parquet(commits, self._schema)
        return self._newest(rows) if len(commits) > 1 else rows

    def frozen(self) -> TableSnapshot:
        """Materialise a snapshot so that later reads do not rescan and merge the commits."""
        return TableSnapshot(self.latest_version(), materialise(self.read()))

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert the rows, replacing existing rows with the same keys.

        Streams pass their batch ID as `version`; rewriting a version is idempotent.
        """
        if version is None:
            version = max(self._commits(), default=-1) + 1
        rows = rows.selectExpr("*", f"{version}L AS version")
        prior_commits = self._since_snapshot(version)
        should_compact = len(prior_commits) >= COMMITS_PER_SNAPSHOT
        if should_compact:
            rows = self._newest(rows.unionByName(self.read_with_versions(version)))
        commit_type = "snapshot" if should_compact or not prior_commits else "changes"
        commit = ManagedFolder(self._folder, f"{version:010d}-{commit_type}")
        self._own_commits.append(commit)
        rows.write.parquet(commit.path)
        while should_compact and self._own_commits[0].name < prior_commits[0]:
            self._own_commits.pop(0).discard()

    def _commits(self) -> dict[int, str]:
        names = self._folder.children_holding(COMPLETE_MARKER)
        return {int(name.partition("-")[0]): name for name in names}

    def _since_snapshot(self, before: int | None) -> list[str]:
        commits = []
        for version, name in sorted(self._commits().items()):
            if before is None or version < before:
                commits = [name] if "-snapshot-" in name else [*commits, name]
        return commits

    def _newest(self, rows: DataFrame) -> DataFrame:
        rank_sql = f"row_number() OVER (PARTITION BY {', '.join(self._keys)} ORDER BY version DESC)"
        return (
            rows.selectExpr("*", f"{rank_sql} AS _age").where("_age = 1").drop("_age")
        )
