"""Access directories on any file system in the cluster's Hadoop configuration."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for operations that Spark's readers and writers do not offer."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._as_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self._fs.exists(self._location):
            return []
        return [
            entry.getPath().getName() for entry in self._fs.listStatus(self._location)
        ]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        self._write(f"{name}.draft", text, overwrite=False)
        if not self._fs.rename(self._entry(f"{name}.draft"), self._entry(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def write_hint(self, name: str, text: str) -> None:
        """Overwrite a small file in place. Readers may see a partial write and must validate it."""
        self._write(name, text, overwrite=True)

    def read_hint(self, name: str) -> str:
        """Read a ``write_hint`` file; return an empty string if missing or currently unreadable."""
        try:
            return self.read_text(name) if self.has(name) else ""
        except Py4JJavaError:
            return ""

    def create_until_exit(self) -> None:
        """Create the directory, which must not exist, and mark it for deletion on exit."""
        if self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def _write(self, name: str, text: str, overwrite: bool) -> None:
        stream = self._fs.create(self._entry(name), overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._as_path(f"{self.path}/{name}")
