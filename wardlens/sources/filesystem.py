"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class Location:
    """A path or URI, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java_class("org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _java_class(self, name: str):
        return getattr(self._spark._jvm, name)

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and authority, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the :meth:`qualified` path as a URI, with special characters escaped."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching paths, sorted."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return self._java_class("org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )

    def write_text(self, text: str) -> None:
        """Write ``text`` to a new file, failing if the file already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: str) -> None:
        if not self._system.rename(
            self._path, self._java_class("org.apache.hadoop.fs.Path")(target)
        ):
            raise OSError(f"could not move {self._path.toString()} to {target}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller has just created."""
        self._system.delete(self._path, True)
