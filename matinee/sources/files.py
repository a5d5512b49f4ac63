"""Small-file operations on whichever file system Spark is configured for."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _child(self, name: str):
        return self._hadoop.Path(self._path, name)

    def contains(self, name: str) -> bool:
        """Return whether this directory has an entry with the given name."""
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path exists and is a regular file."""
        return self._fs.isFile(self._path)

    def names(self, pattern: str) -> list[str]:
        """List the names of this directory's entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._child(pattern)) or []
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last matching name, if any, without fetching the others from the JVM."""
        sorted_statuses = self._fs.globStatus(self._child(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def read_text(self, name: str) -> str:
        """Read a small text file in this directory."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Atomically create a text file. Return False if it already exists."""
        staging_path = self._child(f"_draft-{uuid4().hex}")
        stream = self._fs.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        created = not self.contains(name) and self._fs.rename(
            staging_path, self._child(name)
        )
        if not self.contains(name):
            raise OSError(f"Could not create {name} in {self._path.toString()}.")
        return created

    def publish(self, staging_name: str, name: str) -> None:
        """Atomically rename a staged file or directory to its final name."""
        if not self._fs.rename(self._child(staging_name), self._child(name)):
            raise OSError(f"Could not create {name} in {self._path.toString()}.")

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        return OwnFolder(self._fs, self._child(f"{prefix}-{uuid4().hex}"))


class OwnFolder:
    """A directory created by this application. It is the only kind of path the library ever deletes."""

    def __init__(self, fs, path):
        fs.mkdirs(path)
        self._fs, self._path = fs, path
        self.path: str = fs.makeQualified(path).toString()

    def remove(self) -> None:
        """Recursively delete the directory now."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Recursively delete the directory when the application exits."""
        self._fs.deleteOnExit(self._path)
