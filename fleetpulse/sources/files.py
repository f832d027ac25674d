"""Folder operations using the Hadoop FileSystem API, to support any URI that Spark can read."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def exists_below(spark: SparkSession, folder: str) -> Callable[[str], bool]:
    """Return a function that checks whether a path relative to `folder` exists."""
    filesystem, path = _resolve_hadoop_path(spark, folder)
    return lambda relative_path: filesystem.exists(path.suffix(f"/{relative_path}"))


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether `location` is a folder."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.isDirectory(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match `pattern`, sorted by name."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def size(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of all files under `location`."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` as a fully qualified path, including the file system scheme."""
    filesystem, path = _resolve_hadoop_path(spark, location)
    return filesystem.makeQualified(path).toString()


class ManagedFolder:
    """A folder created by the current run. A run may delete only the folders it created."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._filesystem, self._path = _resolve_hadoop_path(spark, location)
        if self._filesystem.exists(self._path):
            raise FileExistsError(location)
        if not self._filesystem.mkdirs(self._path):
            raise OSError(f"cannot create {location}")

    def touch(self, name: str) -> None:
        """Create an empty file in the folder."""
        self._filesystem.create(self._path.suffix(f"/{name}")).close()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._filesystem.delete(self._path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
