"""Lightweight metadata operations on any Hadoop file system (local, HDFS, object store)."""

import posixpath
import re
import uuid
from contextlib import closing

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


class Folder:
    """A directory accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._to_path(self.path).getFileSystem(hadoop_conf)

    def address(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._to_path(self.path)).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._to_path(self.path))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._files.isFile(self._to_path(self.path))

    def has(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches a name or glob."""
        return bool(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob, relative to this directory."""
        if not (matches := self._glob(pattern)):
            return []
        # Join the paths in the JVM to fetch them all in a single Py4J call.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        listing = (
            self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")
        )
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in listing)

    def write_text(self, name: str, text: str = "") -> None:
        """Create or overwrite a small text file."""
        with closing(
            self._files.create(self._to_path(f"{self.path}/{name}"), True)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically by writing a temporary file and renaming it."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        self.write_text(temp_name, text)
        self._rename(f"{self.path}/{temp_name}", f"{self.path}/{name}")

    def move_to(self, path: str) -> None:
        """Move the directory to ``path``, which must not already exist."""
        self._files.mkdirs(self._to_path(path).getParent())
        self._rename(self.path, path)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._to_path(f"{self.path}/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _rename(self, src: str, dst: str) -> None:
        if self._files.exists(self._to_path(dst)):
            raise FileExistsError(f"{dst} already exists")
        if not self._files.rename(self._to_path(src), self._to_path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def _glob(self, pattern: str) -> JavaArray | None:
        escaped_path = _GLOB_CHARACTER.sub(r"\\\g<0>", self.path)
        return self._files.globStatus(self._to_path(f"{escaped_path}/{pattern}"))
