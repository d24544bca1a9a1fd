"""File operations missing from the DataFrame API, for any file system that Spark can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size of this file or directory in bytes, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def first_line(self) -> str | None:
        """Return the first non-empty line, or None. Compressed files are supported."""
        codec_factory = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory
        codec = codec_factory(self._system.getConf()).getCodec(self._path)
        raw_stream = self._system.open(self._path)
        stream = codec.createInputStream(raw_stream) if codec else raw_stream
        scanner = self._jvm.java.util.Scanner(stream, "UTF-8")
        try:
            return scanner.findWithinHorizon(r"[^\r\n]+", 0)
        finally:
            scanner.close()

    def touch(self) -> None:
        self._system.create(self._path).close()

    def remove(self) -> None:
        self._system.delete(self._path, True)
