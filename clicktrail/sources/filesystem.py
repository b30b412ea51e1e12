"""File system helpers for any Hadoop-compatible storage that Spark can access."""

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_own_folders: set[str] = set()
_temporary_folders: set[str] = set()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory contains the ``_SUCCESS`` marker of a completed write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    return fs.exists(hadoop_path)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Mark a directory as fully written by creating its ``_SUCCESS`` marker if missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{SUCCESS_MARKER}")
    if not fs.exists(hadoop_path):
        fs.create(hadoop_path).close()


def ensure_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to an unused path on the same file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def create_owned_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory that this run owns and may delete. Raises if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    _own_folders.add(folder)


def remove_if_own(spark: SparkSession, folder: str) -> bool:
    """Delete a directory only if ``create_owned_directory`` created it in this run. Returns whether it was deleted."""
    if folder not in _own_folders:
        return False
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    _own_folders.remove(folder)
    return fs.delete(hadoop_path, True)


def create_temp_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted when the application exits. Raises if it already exists."""
    create_owned_directory(spark, folder)
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)


def delete_temp_path(spark: SparkSession, path: str) -> None:
    """Delete a direct child of a directory that ``create_temp_directory`` created in this run. Raises for other paths."""
    parent, _, name = path.rpartition("/")
    if parent not in _temporary_folders or name in ("", ".", ".."):
        raise ValueError(f"{path} is not a scratch path of this run")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
