"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so paths resolve the same way as in `spark.read`.
"""

import re
from contextlib import closing
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

# File systems where writes are atomic and a rename requires a copy.
_OBJECT_STORES = ("s3", "gcs")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def resolve_worker_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to the equivalent PyArrow file system and path for Python workers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = re.sub(r"\As3[an]:", "s3:", file_system.makeQualified(hadoop_path).toString())
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def write_atomic_if_absent(file_system: FileSystem, path: str, content: bytes) -> None:
    """Write a file atomically from a task, unless an earlier attempt already created it.

    All task attempts must produce the same content for a given path.
    """
    if file_system.get_file_info(path).type == FileType.File:
        return
    is_object_store = file_system.type_name in _OBJECT_STORES
    write_path = (
        path if is_object_store else f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
    )
    with file_system.open_output_stream(write_path, compression=None) as stream:
        stream.write(content)
    if not is_object_store:
        file_system.move(write_path, path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under `folder` that match a glob pattern, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the immediate subdirectories of `folder`, sorted by name."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(folder)
    statuses = file_system.listStatus(hadoop_path)
    return sorted(
        status.getPath().toString() for status in statuses if status.isDirectory()
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file. Fails if the file exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory within the same file system. Fails if the target exists."""
    file_system, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target):
        raise FileExistsError(new_path)
    file_system.mkdirs(target.getParent())
    if not file_system.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the library created in this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def make_new_folder(spark: SparkSession, path: str) -> None:
    """Create a directory. Fails if it exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    file_system.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a new directory that is deleted when the application exits."""
    make_new_folder(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
