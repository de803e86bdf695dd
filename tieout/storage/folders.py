"""Folder operations on whichever file system Spark is configured for."""

import uuid
from contextlib import ExitStack

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._fs.makeQualified(root_path).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List a subfolder's entry names in sorted order. Intended for folders with few entries."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in a subfolder."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file or folder. Fails if the target already exists."""
        target = self._resolve(new_name)
        if self._fs.exists(target):
            raise FileExistsError(self.path(new_name))
        self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._resolve(old_name), target):
            raise OSError(
                f"cannot rename {self.path(old_name)} to {self.path(new_name)}"
            )

    def make_temporary(self, prefix: str, until: ExitStack | None = None) -> str:
        """Create a temporary subfolder with a unique, random name and return its path.

        It is deleted when the ``until`` stack closes or, if none is given, when the application exits.
        """
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._resolve(name)
        self._fs.mkdirs(temp_path)
        if until is None:
            self._fs.deleteOnExit(temp_path)
        else:
            until.callback(self._fs.delete, temp_path, True)
        return self.path(name)

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
