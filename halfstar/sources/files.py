"""File utilities that use the Hadoop FileSystem API to work on any storage Spark can read."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

_owned_folders: dict[str, "NewFolder"] = {}


def join(folder: str, *names: str) -> str:
    return "/".join([str(folder).rstrip("/"), *names])


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_local_path(spark: SparkSession, location: str) -> bool:
    return _resolve_hadoop_path(spark, location)[0].getUri().getScheme() == "file"


def depth(spark: SparkSession, location: str) -> int:
    """Count the non-empty, slash-separated segments of a location's fully qualified URI."""
    fs, path = _resolve_hadoop_path(spark, location)
    return sum(map(bool, fs.makeQualified(path).toString().split("/")))


def fingerprint(spark: SparkSession, location: str) -> str:
    """Hash the name, size and modification time of every file under a location."""
    listing = spark.read.load(location, "binaryFile", recursiveFileLookup=True)
    hash_expr = "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    return str(listing.selectExpr(f"sum(cast({hash_expr} AS decimal(38)))").first()[0])


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def read_text(spark: SparkSession, file: str) -> str:
    fs, path = _resolve_hadoop_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> Callable[[], object]:
    """Create a text file atomically and return a callback that deletes it.

    An existing file is never overwritten.
    """
    fs, target_path = _resolve_hadoop_path(spark, join(folder, name))
    _, temp_path = _resolve_hadoop_path(spark, join(folder, f".{unique_name()}"))
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{join(folder, name)} was created by another writer")
    return lambda: fs.delete(target_path, False)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def unique_name() -> str:
    return uuid.uuid4().hex


class NewFolder:
    """A directory with a unique random name. The library only deletes directories of this type."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.name = f"{prefix}-{unique_name()}"
        self.path = join(parent, self.name)
        _owned_folders[self.path] = self

    def remove(self) -> None:
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(path, True)
        _owned_folders.pop(self.path, None)

    def remove_at_exit(self) -> None:
        fs, path = _resolve_hadoop_path(self.spark, self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def list_owned_folders(spark: SparkSession) -> list[NewFolder]:
    """Return the directories that this session has created and not yet deleted."""
    return [folder for folder in list(_owned_folders.values()) if folder.spark is spark]


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
