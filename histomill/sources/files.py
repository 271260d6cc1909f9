"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

COMPLETE_MARKER = "_SUCCESS"
PREVIOUS_FOLDER = "_previous"


def safe_name(name: str) -> str:
    """Sanitise a name into a single, non-hidden path segment. Safe names are returned unchanged.

    The result is ASCII, because a JVM started without a UTF-8 locale garbles non-ASCII file names.
    """
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.+-]{0,199}", name):
        return name
    slug = re.sub(r"[^A-Za-z0-9]+", "_", name).strip("_")[:100] or "unnamed"
    return f"{slug}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def decode_uri_sql(uri: str) -> str:
    """Return SQL that percent-decodes a file URI without converting plus signs to spaces."""
    return f"url_decode(replace({uri}, '+', '%2B'))"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path so that Spark and task code resolve it to the same location.

    Task code treats a path without a scheme as local, so such paths are qualified against the
    default file system unless that is also local.
    """
    path = str(path).rstrip("/")
    default_fs = spark._jsc.hadoopConfiguration().get("fs.defaultFS")
    if re.match(r"[A-Za-z][\w+.-]*:/", path) or default_fs.startswith("file:"):
        return path
    return Folder(spark, path).path


class Folder:
    """A folder on shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._storage = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._storage.makeQualified(root).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def for_reading(self, names: Iterable[str]) -> list[str]:
        """Return the full path for each name, escaped with `escape_glob`."""
        return [escape_glob(self / name) for name in names]

    def read_parquet(
        self, names: Iterable[str], schema: str, **options: str | bool
    ) -> DataFrame:
        """Read Parquet datasets into a single DataFrame, which is empty if `names` is empty."""
        reader = self.spark.read.schema(schema)
        paths = self.for_reading(names)
        return (
            reader.options(**options).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )

    def exists(self, name: str) -> bool:
        """Return True if a file or folder with this name exists."""
        return self._storage.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return matching relative paths, sorted. Intended for runs and commits, not data files."""
        full_pattern = self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        matches = self._storage.globStatus(full_pattern) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def children_holding(self, name: str) -> list[str]:
        """Return the names of the subfolders that contain `name`."""
        return [path.split("/")[0] for path in self.glob(f"*/{name}")]

    def relative_file_path(self) -> str:
        """Return a SQL expression for a row's source file path, relative to this folder."""
        return f"substr({decode_uri_sql('_metadata.file_path')}, {len(self.path) + 2})"

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create or overwrite a small file, creating parent folders as needed."""
        stream = self._storage.create(self._at(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read the contents of a small file."""
        stream = self._storage.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        return json.loads(self.read_bytes(name))

    def write_json(self, name: str, document: Any) -> None:
        """Create or overwrite a pretty-printed JSON file."""
        self.write_bytes(
            name, f"{json.dumps(document, indent=2, ensure_ascii=False)}\n".encode()
        )

    def write_apart(
        self,
        df: DataFrame,
        partition_columns: Sequence[str],
        targets: Mapping[tuple[str | int, ...], str],
    ) -> None:
        """Split `df` by `partition_columns` and write each partition to its target in one job.

        As in a partitioned write, those columns are implied by the path and not stored. Targets are
        replaced as in `publish`; a target with no rows is left without a dataset.
        """
        if not targets:
            return
        staging = ManagedFolder(self, "_staging")
        key_sql = f"concat_ws('/', {', '.join(f'string({column})' for column in partition_columns)})"
        keyed_df = df.selectExpr("*", f"md5({key_sql}) AS target").drop(
            *partition_columns
        )
        keyed_df.write.partitionBy("target").parquet(staging.path)
        written_partitions = set(staging.glob("target=*"))
        for values, target in targets.items():
            digest = hashlib.md5(
                "/".join(map(str, values)).encode(), usedforsecurity=False
            )
            if (partition := f"target={digest.hexdigest()}") in written_partitions:
                self.publish(f"{staging.name}/{partition}", target)
            else:
                self._keep_previous(target)
        staging.discard()

    def publish(self, source: str, target: str) -> None:
        """Move a completed dataset to its final location.

        Any existing dataset there is archived under ``_previous``, so reruns never lose data.
        """
        self._keep_previous(target)
        self._move(source, target)

    def _keep_previous(self, name: str) -> None:
        if self.exists(name):
            self._move(
                name, f"{PREVIOUS_FOLDER}/{datetime.now(UTC):%Y%m%d_%H%M%S_%f}/{name}"
            )

    def _move(self, source: str, target: str) -> None:
        destination = self._at(target)
        self._storage.mkdirs(destination.getParent())
        if not self._storage.rename(self._at(source), destination):
            raise OSError(f"Could not move {self / source} to {self / target}")

    def _at(self, name: str) -> JavaObject:
        return self._hadoop_path(self / name)


class ManagedFolder(Folder):
    """A subfolder with a unique random name. These are the only folders this library deletes."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent.spark, parent / self.name)

    def discard(self, subpath: str = "") -> None:
        """Recursively delete the folder, or only `subpath` if given."""
        self._storage.delete(self._at(subpath), True)
