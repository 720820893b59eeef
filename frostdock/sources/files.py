"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream ignores files modified more than a week before the newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopDirectory:
    """A directory on one of the session's Hadoop file systems. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path_class(path).getFileSystem(hadoop_conf)

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern, in ascending order."""
        return sorted(status.getPath().getName() for status in self._matching(pattern))

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def qualified_path(self) -> str:
        """Return the directory's fully qualified URI, which is independent of the session."""
        return self._file_system.makeQualified(self._path_class(self.path)).toString()

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename an entry. Raises ``FileExistsError`` if the target already exists."""
        target_path = self._child(new_name)
        if self._file_system.exists(target_path):
            raise FileExistsError(f"{self.path}/{new_name} exists already")
        self._file_system.mkdirs(target_path.getParent())
        if not self._file_system.rename(self._child(old_name), target_path):
            raise OSError(f"could not rename {old_name} to {new_name} in {self.path}")

    def _matching(self, pattern: str) -> list[JavaObject]:
        glob_path = self._path_class(f"{escape_glob_path(self.path)}/{pattern}")
        return self._file_system.globStatus(glob_path) or []

    def _child(self, name: str) -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
