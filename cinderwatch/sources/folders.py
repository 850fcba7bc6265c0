"""Lightweight metadata operations on any file system that Spark supports."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(
            spark.sparkContext._jvm, "org.apache.hadoop.fs.Path"
        )
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def is_marked(self, *markers: str) -> bool:
        """Return whether the path is a directory containing any of `markers`. Avoids listing large directories."""
        return self._files.isDirectory(self._locate("")) and any(
            map(self.exists, markers)
        )

    def mounted_path(self) -> str | None:
        """Return the local OS path, or None if this is not a directory on a `file:` file system."""
        uri = self._files.makeQualified(self._locate("")).toUri()
        is_mounted = uri.getScheme() == "file" and self._files.isDirectory(
            self._locate("")
        )
        return uri.getPath() if is_mounted else None

    def names_in(self, name: str) -> list[str]:
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(name))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> None:
        """Rename a fully written file or directory to `target`, which must not already exist."""
        if "/" in target:
            self._files.mkdirs(self._locate(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._locate(source), self._locate(target)
        ):
            raise OSError(
                f"Could not publish {self.path}/{target}; is another job writing there?"
            )

    def remove(self, name: str) -> None:
        self._files.delete(self._locate(name), True)
