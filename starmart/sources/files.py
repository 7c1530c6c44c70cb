"""File system operations that the DataFrame API lacks, for any storage that Spark can access."""

from __future__ import annotations

import re
from contextlib import ExitStack
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def _child(self, name: str) -> JavaObject:
        return self._to_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def make(self) -> None:
        self._files.mkdirs(self._to_path(self.path))

    def names_in(self, name: str) -> list[str]:
        """List the entry names in subdirectory ``name``, or return an empty list if it does not exist."""
        if not self.has(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._child(name))
        ]

    def find(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = self._files.globStatus(self._to_path(f"{escaped_path}/{pattern}"))
        return [status.getPath().toString() for status in statuses or []]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write ``text`` to the file ``name``, which must not already exist."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory. The destination must not already exist."""
        self._files.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def for_block(self, stack: ExitStack) -> str:
        """Create a unique temporary subdirectory that is deleted when ``stack`` is closed."""
        temp_dir = self._make_fresh()
        stack.callback(self._files.delete, temp_dir, True)
        return temp_dir.toString()

    def for_application(self) -> str:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._make_fresh()
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _make_fresh(self) -> JavaObject:
        temp_dir = self._child(f"starmart-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        return temp_dir
