"""File operations that DataFrame writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on the Hadoop file system resolved from its path. Methods take relative paths."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._conf = self._context._jsc.hadoopConfiguration()
        self._new_path = self._hadoop("fs.Path")
        self._system = self._new_path(path).getFileSystem(self._conf)
        self._root = self._system.makeQualified(self._new_path(path))
        self.path: str = self._root.toString()

    def arrow_uri(self) -> str:
        """Return the Arrow-compatible URI that tasks use to access this directory."""
        return quote(self.path.replace("s3a://", "s3://", 1), safe=":/@")

    def create(self, name: str = ".") -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._at(name))

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file."""
        return self._system.isFile(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in ascending order."""
        return [self._name_of(match) for match in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, if any."""
        matches = self._glob(pattern)
        return self._name_of(matches[-1]) if len(matches) else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._at(name))) as stream:
            return bytes(
                self._hadoop("io.IOUtils").readFullyToByteArray(stream)
            ).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Fails if it already exists."""
        with self.publishing(name) as stream:
            stream.write(text.encode())

    @contextmanager
    def publishing(self, name: str, replace: bool = False) -> Iterator[JavaObject]:
        """Yield an output stream to a hidden temporary file, renamed to ``name`` on success.

        Fails if the destination exists, unless ``replace`` is set.
        """
        temp_name = f".draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._at(temp_name))) as stream:
            yield stream
        rename_enum = self._hadoop("fs.Options$Rename")
        options = self._context._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            self._root.toUri(), self._conf
        )
        file_context.rename(self._at(temp_name), self._at(name), options)

    def copy_into(self, name: str, output_stream: JavaObject, skip: int = 0) -> None:
        """Copy a file to ``output_stream``, omitting its first ``skip`` bytes."""
        with closing(self._system.open(self._at(name))) as input_stream:
            input_stream.seek(skip)
            self._hadoop("io.IOUtils").copyBytes(
                input_stream, output_stream, self._conf, False
            )

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._system.getFileStatus(self._at(name)).getLen()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a staging subdirectory that Spark readers ignore, and delete it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._system.delete(self._at(name), True)

    def _hadoop(self, class_name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.{class_name}")

    def _at(self, name: str) -> JavaObject:
        return self._new_path(self._root, name)

    def _glob(self, pattern: str):
        return self._system.globStatus(self._at(pattern)) or []

    def _name_of(self, file_status: JavaObject) -> str:
        return file_status.getPath().toString().removeprefix(f"{self.path}/")
