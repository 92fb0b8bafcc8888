"""Small-file I/O on any file system accessible to the Spark session."""

from __future__ import annotations

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def as_pattern(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def list_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """List ``file_name``, ``landed_at``, ``size`` and ``path`` per data file without opening it."""
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    metadata_df = files_df.select(
        "_metadata.file_path", "modificationTime", "length", "path"
    )
    return metadata_df.toDF("file_name", "landed_at", "size", "path")


def collect_paths(files: DataFrame) -> list[str]:
    """Collect escaped paths from ``list_files``. Spark already holds listings on the driver."""
    return [as_pattern(row.path) for row in files.select("path").collect()]


class Folder:
    """A folder on a local, HDFS or object-store path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _at(self, name: str) -> JavaObject:
        return self._new_path(f"{self.path}/{name}")

    @property
    def exists(self) -> bool:
        """Whether the path exists."""
        return self.has("")

    @property
    def is_file(self) -> bool:
        """Whether the path is a file rather than a folder."""
        return self._files.isFile(self._at(""))

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._files.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder without creating it."""
        name = f"{prefix}-{uuid4().hex}"
        return OwnedFolder(name, f"{self.path}/{name}", self._files, self._at(name))


class OwnedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(
        self, name: str, path: str, files: JavaObject, hadoop_path: JavaObject
    ) -> None:
        self.name = name
        self.path = path
        self._files = files
        self._location = hadoop_path

    def discard(self) -> None:
        """Recursively delete the folder immediately."""
        self._files.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Create the folder and register it for deletion when the Spark application exits."""
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)
