"""Small-file I/O and directory listing on any file system that Spark is configured for."""

import time

from pyspark.sql import SparkSession


class Location:
    """A Hadoop file system path for manifests, markers and other small files. Use it only on the driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def __str__(self) -> str:
        return self._text

    def absolute(self) -> str:
        """Return a fully qualified URI, or a plain path on a mounted file system, for tasks and external tools."""
        return self._system.makeQualified(self._path).toString().removeprefix("file:")

    def exists(self) -> bool:
        """Return whether the path exists or, for a glob pattern, matches any file or directory."""
        return bool(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path).getLen()

    def row_groups(self) -> int:
        """Return the number of row groups in the Parquet file."""
        reader_class = getattr(
            self._spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        )
        return (
            reader_class.readFooter(self._system.getConf(), self._path)
            .getBlocks()
            .size()
        )

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._path)

    def write(self, content: str | bytes = b"") -> None:
        """Create or overwrite the file."""
        stream = self._system.create(self._path, True)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def read(self) -> bytes:
        """Return the contents of the file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def release_as(self, target: "Location") -> None:
        """Move a newly written file to ``target``, with a later modification time than any file published before it."""
        time.sleep(0.002)
        self._system.setTimes(self._path, time.time_ns() // 1_000_000, -1)
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"{self} could not be moved to {target}.")

    def discard(self) -> None:
        """Recursively delete a temporary directory. Use only on directories that the caller has just written."""
        self._system.delete(self._path, True)
