"""Basic file and directory operations on any file system that Spark is configured for."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Resolve ``path`` to an absolute path."""
        hadoop_path = self._path(path)
        return (
            path
            if hadoop_path.isAbsolute()
            else self._system.makeQualified(hadoop_path).toUri().getPath()
        )

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern, in order."""
        matches = self._system.globStatus(self._path(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> bool:
        return self._system.rename(self._path(source), self._path(target))
