"""A minimal Hadoop FileSystem wrapper that works with any file system configured for the session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._files.deleteOnExit(self._location)

    def write(self, content: bytes) -> None:
        """Write a small file at this path, failing if it already exists."""
        stream = self._files.create(self._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        stream = self._files.open(self._location)
        try:
            return bytes(
                self.spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(
                    stream
                )
            )
        finally:
            stream.close()

    def size(self) -> int:
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries that Spark readers ignore."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as one string. Per-entry Py4J calls would take minutes for a large directory.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._location)
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        names = f",{listing}".split(f",{self.uri()}/")[1:]
        if len(names) != len(paths):
            names = [path.getName() for path in paths]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def move_to(self, destination: "Folder") -> None:
        """Rename this directory. Fail if ``destination`` exists, rather than overwriting or merging into it."""
        if destination.exists() or not self._files.rename(
            self._location, destination._location
        ):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    @contextmanager
    def staging(self) -> Iterator["Folder"]:
        """Yield a unique, hidden staging subdirectory. Anything left in it is deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._location, True)


def get_input_file_sizes(df: DataFrame, limit: int) -> list[int]:
    """Return the size in bytes of each input file of ``df``, or an empty list if there are more than ``limit`` files."""
    files = df._jdf.inputFiles()
    return (
        [Folder(df.sparkSession, unquote(path)).size() for path in files]
        if len(files) <= limit
        else []
    )
