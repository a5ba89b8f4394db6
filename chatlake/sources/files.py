"""Metadata file I/O and directory listings through the Hadoop FileSystem API."""

import uuid
from posixpath import dirname
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from chatlake.errors import ConcurrentWriteError

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory on a Hadoop-compatible file system. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._at().getFileSystem(self._configuration)

    def _at(self, name: str = ""):
        return self._path_class(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._at()).toUri().toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists."""
        return self._file_system.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._at(name))
        )
        return sorted(
            child for child in names if not child.startswith(_HIDDEN_PREFIXES)
        )

    def overlaps_input_of(self, df: DataFrame) -> bool:
        """Return whether ``df`` reads any file under this directory or a part file in its parent."""
        dir_uri = urlsplit(self.uri())
        input_uris = map(urlsplit, df.inputFiles())
        prefixes = f"{dir_uri.path}/", f"{dirname(dir_uri.path)}/part-"
        return any(
            uri[:2] == dir_uri[:2] and f"{uri.path}/".startswith(prefixes)
            for uri in input_uris
        )

    def hidden_sibling(self, suffix: str) -> "Folder":
        """Return an underscore-prefixed sibling directory, which readers of the parent ignore."""
        qualified_path = self._file_system.makeQualified(self._at())
        return Folder(
            self._spark,
            f"{qualified_path.getParent().toString()}/_{qualified_path.getName()}.{suffix}",
        )

    def rename_to(self, target: "Folder") -> None:
        """Rename this directory to ``target``, which must not already exist."""
        if target.exists() or not self._file_system.rename(self._at(), target._at()):
            raise ConcurrentWriteError(f"cannot rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists(name) and self._file_system.rename(
            temp_path, self._at(name)
        )

    def copy_to(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file to the ``target`` directory, which may be on a different file system."""
        keep_source, overwrite = True, False
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            self._file_system,
            self._at(name),
            target._file_system,
            target._at(new_name),
            not keep_source,
            overwrite,
            self._configuration,
        )
