"""Hadoop file system operations that Spark's readers and writers do not provide."""

import hashlib
import re
from contextlib import closing

from pyspark.sql import SparkSession

from hectagrid.functions.common import Sql

_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9_]"
_PLAIN_LENGTH = 64
_DIGEST_LENGTH = 16


class Folder:
    """A folder on the Hadoop file system resolved from its path. Has no delete operations."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._child("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._system.exists(self._child(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(name):
            return []
        entries = self._system.listStatus(self._child(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def any_file(self, name: str) -> str | None:
        """Return the relative path of any one entry in a subfolder, or None if there is none."""
        if not self.has(name):
            return None
        entries = self._system.listStatusIterator(self._child(name))
        return (
            f"{name}/{entries.next().getPath().getName()}"
            if entries.hasNext()
            else None
        )

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._child(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small file to a temporary path, then rename it so partial writes are not visible."""
        with closing(self._system.create(self._child(f"{name}.unfinished"))) as stream:
            stream.write(text.encode())
        self.move(f"{name}.unfinished", name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating the target's parent folders as needed."""
        self._system.mkdirs(self._child(target).getParent())
        if not self._system.rename(self._child(source), self._child(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")


def to_folder_name(name: str) -> str:
    """Return a layer or table name as is if path-safe, otherwise sanitised with a hash suffix."""
    sanitised = re.sub(_UNSAFE_CHARS_PATTERN, "_", name)[:_PLAIN_LENGTH]
    if name and sanitised == name:
        return name
    return f"{sanitised}-{hashlib.sha256(name.encode()).hexdigest()[:_DIGEST_LENGTH]}"


def folder_name_expr(name: Sql) -> Sql:
    """Build the SQL expression equivalent to :func:`to_folder_name`."""
    sanitised = (
        f"left(regexp_replace({name}, '{_UNSAFE_CHARS_PATTERN}', '_'), {_PLAIN_LENGTH})"
    )
    digest = f"left(sha2({name}, 256), {_DIGEST_LENGTH})"
    return f"if({name} != '' AND {sanitised} = {name}, {name}, concat({sanitised}, '-', {digest}))"
