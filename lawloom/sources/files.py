"""File operations that the DataFrame API lacks, for any file system that Spark can access."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().toString()
            for entry in self._fs.listStatus(self._path)
            if entry.isDirectory()
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_from_draft(self, text: str, temp_path: "SharedPath") -> None:
        """Create a small file by renaming a temporary file, so that readers never see a partial write."""
        temp_path.create(text.encode())
        if self.exists() or not self._fs.rename(temp_path._path, self._path):
            raise FileExistsError(self.qualified())

    def remove(self) -> None:
        """Delete the path immediately. Use only for folders created by this run."""
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the path when the application exits. Use only for folders created by this run."""
        self._fs.deleteOnExit(self._path)
