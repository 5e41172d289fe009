"""URI-based access to shared storage that works the same on the driver and on executors."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyarrow import NativeFile
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Connecting to a remote store is slow, so each process caches one connection per bucket or NameNode.
_filesystem_cache: dict[str, tuple[FileSystem, str]] = {}


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI Spark would use for ``path``, so that every node resolves the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def is_visible_to_spark(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, including in stores that only Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(
        hadoop_path
    )


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to an Arrow filesystem and the path within it."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, path = rest.removeprefix("//").partition("/")
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    if root_uri not in _filesystem_cache:
        _filesystem_cache[root_uri] = FileSystem.from_uri(root_uri)
    filesystem, root = _filesystem_cache[root_uri]
    return filesystem, f"{root.rstrip('/')}/{path}"


def exists(uri: str) -> bool:
    """Return whether a file or folder exists at a qualified URI."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).type != FileType.NotFound


def open_file(uri: str) -> NativeFile:
    """Open the file at a qualified URI for random-access reading."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def temporary_folder(parent_uri: str) -> Iterator[str]:
    """Create a uniquely named folder under ``parent_uri`` and delete only that folder on exit."""
    uri = f"{parent_uri}/_staging-{uuid4().hex}"
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(path)
    try:
        yield uri
    finally:
        filesystem.delete_dir(path)
