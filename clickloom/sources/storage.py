"""Directory listing and small-file I/O on any file system that Spark is configured to access."""

from pyspark.sql import SparkSession


class StoragePath:
    """A path on HDFS, an object store or a local disk, accessed using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file and rename it into place, so streaming readers never see a partial file."""
        temp_path = self._new_path(
            self._path.getParent(), f"_{self._path.getName()}.draft"
        )
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri())

    def move(self, destination: str) -> None:
        """Move the file or directory. ``destination`` must be on the same file system and must not exist."""
        target = self._new_path(destination)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"cannot move {self.uri()} to {destination}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)
