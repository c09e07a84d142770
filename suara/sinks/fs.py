"""File-system calls through Hadoop's FileSystem API, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def is_dir(self, path: str) -> bool:
        fs, p = self._fs(path), self._path(path)
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def list(self, path: str) -> list[tuple[str, bool, int]]:
        """(name, is_dir, length) of each entry of a folder; empty if it does not exist."""
        fs, p = self._fs(path), self._path(path)
        if not fs.exists(p):
            return []
        return [
            (s.getPath().getName(), s.isDirectory(), s.getLen()) for s in fs.listStatus(p)
        ]

    def visible(self, path: str) -> list[tuple[str, bool, int]]:
        """Entries Spark's readers would see: names not starting with ``_`` or ``.``."""
        return [e for e in self.list(path) if not e[0].startswith(("_", "."))]

    def glob(self, pattern: str) -> list[str]:
        """Paths matching a glob pattern, from one listing call."""
        statuses = self._fs(pattern).globStatus(self._path(pattern))
        return [] if statuses is None else [str(s.getPath()) for s in statuses]

    def rename(self, src: str, dst: str) -> None:
        if not self._fs(src).rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Create ``path`` (failing if it exists) holding ``text`` in UTF-8."""
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, data: bytes) -> None:
        """Create ``path`` (failing if it exists) holding ``data``."""
        out = self._fs(path).create(self._path(path), False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def delete_own(self, path: str) -> None:
        """Delete a file or folder that the current run created itself."""
        self._fs(path).delete(self._path(path), True)
