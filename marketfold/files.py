"""File-system calls through the Hadoop API, so paths work on any storage the cluster mounts."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class FileOps:
    """Minimal file-system calls through the Hadoop API, so paths work on any cluster storage."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def names(self, path: str) -> list[str]:
        """Names of what lies in the folder ``path``, hidden files left out; none when it is absent."""
        p, fs = self._fs(path)
        found = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
        return sorted(n for n in found if n[0] not in "._")

    def read_text(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new small file, which appears under its name only once it is complete."""
        folder, name = path.rsplit("/", 1)
        part, fs = self._fs(f"{folder}/_{uuid.uuid4().hex}-{name}")
        stream = fs.create(part, True)
        stream.write(bytearray(text, "utf-8"))
        stream.close()
        if self.exists(path) or not fs.rename(part, self._fs(path)[0]):
            raise RuntimeError(f"{path} was written by another job")

    def delete(self, path: str) -> None:
        p, fs = self._fs(path)
        if fs.exists(p):
            fs.delete(p, True)

    def is_dir(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())

    def data_files(self, path: str) -> dict[str, str]:
        """Every data file at or below ``path``, with its size and time of change; none when it is absent."""
        p, fs = self._fs(path)
        if not fs.exists(p):
            return {}
        found, listing = {}, fs.listFiles(p, True)
        while listing.hasNext():
            f = listing.next()
            if f.getPath().getName()[0] not in "._":
                found[f.getPath().toString()] = f"{f.getLen()}-{f.getModificationTime()}"
        return found

    def uri(self, path: str) -> str:
        """``path`` as Spark writes it in a row's ``_metadata.file_path``."""
        return re.sub("^file:/+", "file:/", self._jvm.org.apache.hadoop.fs.Path(path).toUri().toString())
