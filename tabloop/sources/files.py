"""Helpers for small metadata files, accessed through the same Hadoop file system that Spark uses for the path."""

import json
import uuid

from pyspark.sql import SparkSession

from tabloop.session import get_shared_dir


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the fully qualified URI, for readers that do not know Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def modified(self) -> int:
        fs, path = self._resolve()
        return fs.getFileStatus(path).getModificationTime()

    def children(self) -> list[str]:
        fs, path = self._resolve()
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def remove(self) -> None:
        """Recursively delete a path created by this run. Never call this on an externally supplied path."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)

    def read_json(self) -> dict:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, document: dict) -> None:
        """Create the JSON file atomically by writing a hidden temporary file and renaming it."""
        fs, path = self._resolve()
        _, temp_path = Location(
            self.spark, f"{path.getParent().toString()}/.{uuid.uuid4().hex}"
        )._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)


def temporary_folder(spark: SparkSession, prefix: str) -> Location:
    """Create a temporary directory that is shared by all executors and deleted when the application exits."""
    folder = Location(spark, f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}")
    folder.create_until_exit()
    return folder


class JsonCommitLog:
    """An append-only log of JSON entries numbered from 1, where the latest is current. Assumes a single writer."""

    def __init__(self, folder: Location):
        self.folder = folder

    def _entry(self, revision: int) -> Location:
        return self.folder / f"{revision:08d}.json"

    def latest(self) -> int:
        """Return the latest revision, or 0 if the log is empty. Uses binary search to stay fast on long logs."""
        low, high = 0, 1
        while self._entry(high).exists():
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._entry(mid).exists() else (low, mid)
        return low

    def read(self, revision: int | None = None) -> dict:
        entry = self._entry(self.latest() if revision is None else revision)
        if not entry.exists():
            raise FileNotFoundError(
                f"no entry {revision or 'yet'} in {self.folder.path}"
            )
        return entry.read_json()

    def add(self, document: dict) -> int:
        revision = self.latest() + 1
        self._entry(revision).write_json(document)
        return revision
