"""Folder operations and atomic publishing of job output on any Hadoop file system.

Nothing here overwrites or deletes a caller's data: output is staged next to its destination and
renamed into place, and only unpublished staging folders are ever removed.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession):
    """Return the JVM Hadoop configuration used by the session's readers and writers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape a path for Spark's readers, which would otherwise treat `*`, `[` or `{` as glob syntax."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isDirectory(hadoop_path)


def glob_folders(spark: SparkSession, pattern: str) -> list[str]:
    """List the folders that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
        if status.isDirectory()
    ]


def split_glob_pattern(spark: SparkSession, pattern: str) -> list[tuple[str, str]]:
    """Expand a glob pattern and return a (parent folder glob, file name regex) pair for each alternative."""
    hadoop = getattr(spark._jvm, "org.apache.hadoop.fs")
    alternatives = (
        glob.rpartition("/") for glob in hadoop.GlobExpander.expand(pattern)
    )
    return [
        (parent_glob, hadoop.GlobPattern.compile(name_glob).pattern())
        for parent_glob, _, name_glob in alternatives
    ]


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Fail fast if the output folder already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output folder already exists: {path}")


def require_non_empty_paths(**paths: str | None) -> None:
    """Raise ValueError if any path argument is None or empty."""
    missing = [name for name, path in paths.items() if not path]
    if missing:
        raise ValueError(f"missing argument: {', '.join(missing)}")


def make_dirs(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = _resolve(spark, source)
    if not file_system.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names in a metadata folder, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if name.startswith(prefix))


def numbered_folder_path(folder: str, label: str, number: int) -> str:
    """Build the path of a numbered subfolder, such as `version-00000003`."""
    return f"{folder}/{label}-{number:08d}"


def get_latest_folder_number(
    spark: SparkSession, folder: str, label: str
) -> int | None:
    """Return the highest subfolder number for `label`, or None if there are no such subfolders."""
    names = list_child_names(spark, folder, f"{label}-")
    return max((int(name.rpartition("-")[2]) for name in names), default=None)


def get_or_store_number(spark: SparkSession, folder: str, value: int) -> int:
    """Return the number stored in `folder`, or store and return `value` if there is none."""
    stored_values = list_child_names(spark, folder)
    if stored_values:
        return int(stored_values[0])
    make_dirs(spark, f"{folder}/{value}")
    return value


class RunScopedFolder:
    """A uniquely named folder owned by the current run. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        file_system, hadoop_path = _resolve(self._spark, self.path)
        file_system.delete(hadoop_path, True)


class NothingToPublish(Exception):
    """Raised by the `write` callback of `publish_atomically` to discard the staged output."""


def publish_atomically(
    spark: SparkSession, target: str, write: Callable[[str], object]
) -> bool:
    """Create `target` atomically and return whether this call created it.

    `write` populates a hidden staging folder, which is then renamed. If `target` exists, an earlier
    attempt has finished and nothing is written, so the call is idempotent and safe to retry.
    """
    if exists(spark, target):
        return False
    staging_folder = RunScopedFolder(
        spark, qualify_path(spark, target).rpartition("/")[0], "_draft"
    )
    try:
        write(staging_folder.path)
        move(spark, staging_folder.path, target)
    except NothingToPublish:
        staging_folder.remove()
        return False
    except Exception:
        staging_folder.remove()
        raise
    return True
