"""File operations that Spark's readers and writers lack, for any Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. Intended only for small files such as commit records and reports."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, name: str, text: str) -> None:
        """Create or overwrite a file by renaming a temporary file, so that readers never see a partial write."""
        temp_name = f".{name}.{uuid4().hex}"
        self.write_text(temp_name, text)
        hadoop_fs = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop_fs.Options.Rename, 1)
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        hadoop_fs.FileUtil.rename(
            self._files, self._child(temp_name), self._child(name), options
        )

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically; raise `FileExistsError` if it already exists."""
        temp_name = f".{name}.{uuid4().hex}"
        self.write_text(temp_name, text)
        if self.holds(name) or not self._files.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(
                f"{self._child(name).toString()} was written by another run"
            )

    def _child(self, name: str):
        return self._path_class(self._path, name)
