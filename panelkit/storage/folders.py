"""Directory listing and small-file I/O on any file system that Spark can access."""

import json
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelkit.errors import NotStoredError


@dataclass(frozen=True)
class Folder:
    """A location such as ``hdfs://...``, ``s3a://...`` or a local path. It does not have to exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this location."""
        fs, path = self._locate()
        return fs.exists(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if the folder does not exist."""
        statuses = self._entries(pattern)
        if not statuses:
            return []
        # Join the paths in the JVM: one Py4J call per entry would slow down a stream as its versions accumulate.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(path.rsplit("/", 1)[-1] for path in joined_paths.split("\n"))

    def first_name(self, pattern: str) -> str | None:
        """Return the name of an arbitrary matching entry, if any. Unlike ``names``, this is cheap for large folders."""
        statuses = self._entries(pattern)
        return statuses[0].getPath().getName() if statuses else None

    def create_once(self, name: str, content: bytes = b"") -> bool:
        """Atomically create a small file if it does not exist, and return whether this call created it.

        Concurrent callers need a file system with hard links or one whose rename never overwrites, such as HDFS.
        """
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_bytes(temp_name, content)
        (fs, source), (_, target) = (self / temp_name)._locate(), (
            self / name
        )._locate()
        try:
            if fs.getUri().getScheme() != "file":
                return not fs.exists(target) and fs.rename(source, target)
            os.link(
                *(fs.makeQualified(path).toUri().getPath() for path in (source, target))
            )
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(source, False)

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, name: str) -> bytes:
        """Read a file written by ``write_bytes``."""
        fs, path = (self / name)._locate()
        if not fs.exists(path):
            raise NotStoredError(
                f"No {name} stored at {self.path}. Run the job that writes it first."
            )
        stream = fs.open(path)
        try:
            return bytes(
                self._java("org.apache.commons.io.IOUtils").toByteArray(stream)
            )
        finally:
            stream.close()

    def write_json(self, name: str, document: Any) -> None:
        """Create a JSON file, failing if it already exists."""
        self.write_bytes(name, json.dumps(document, ensure_ascii=False).encode())

    def read_json(self, name: str) -> Any:
        """Read a file written by ``write_json``."""
        return json.loads(self.read_bytes(name))

    def file_size(self) -> int:
        """Return the file size in bytes, or 0 if this location is a folder or does not exist."""
        fs, path = self._locate()
        return fs.getFileStatus(path).getLen() if fs.isFile(path) else 0

    def modified_at(self) -> datetime:
        """Return the last modification time of the file or folder at this location."""
        fs, path = self._locate()
        return datetime.fromtimestamp(
            fs.getFileStatus(path).getModificationTime() / 1000, UTC
        )

    def temporary_child(self, name: str) -> "TemporaryFolder":
        """Create a new subfolder that is deleted when the application exits."""
        child = TemporaryFolder(self.spark, (self / name).path)
        fs, path = child._locate()
        if fs.exists(path):
            raise FileExistsError(child.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    def _entries(self, pattern: str) -> Sequence[Any]:
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return fs.listStatus(
            path, self._java("org.apache.hadoop.fs.GlobFilter")(pattern)
        )

    def _locate(self) -> tuple[Any, Any]:
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


class TemporaryFolder(Folder):
    """A folder created by this application for its intermediate results."""

    def discard(self) -> None:
        """Delete the folder now instead of at application exit."""
        fs, path = self._locate()
        if fs.cancelDeleteOnExit(path):
            fs.delete(path, True)


def list_input_files(source_df: DataFrame) -> DataFrame:
    """Return a DataFrame's input files as a ``path`` column, without copying the file list into Python."""
    spark = source_df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(
        source_df._jdf.inputFiles()
    ).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).selectExpr(
        "url_decode(replace(value, '+', '%2B')) AS path"
    )
