"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from pyspark.sql import SparkSession


class StorageFolder:
    """A folder on shared storage. All names are relative to this folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._path, name)

    @property
    def location(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the folder's entries, or return an empty list if it doesn't exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def make(self, name: str) -> None:
        """Create a subfolder if it doesn't exist."""
        self._files.mkdirs(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raises `FileExistsError` if the target exists."""
        target = self._child(new_name)
        if self._files.exists(target):
            raise FileExistsError(f"{target} already exists")
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not rename {name} to {target}")
