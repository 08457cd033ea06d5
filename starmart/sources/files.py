"""Folder utilities for any Hadoop file system, including atomic replacement of datasets."""

import re
from collections.abc import Callable
from contextlib import closing
from dataclasses import dataclass
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starmart.session import overridden, new_scratch_path

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """File system metadata operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, subfolder: str | None = None) -> list[str]:
        """List the direct children of the folder or a subfolder; empty if it does not exist."""
        folder = self._child(subfolder) if subfolder else self._root
        if not self._file_system.exists(folder):
            return []
        statuses = self._file_system.listStatus(folder)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def contains(self, name: str) -> bool:
        """Return whether a file or folder exists at this relative path."""
        return self._file_system.exists(self._child(name))

    def url(self, name: str) -> str:
        """Return the fully qualified URI of an entry, which any process can resolve."""
        return self._file_system.makeQualified(self._child(name)).toUri().toString()

    def size_in_bytes(self) -> int:
        """Return the total size of all files in the folder and its subfolders."""
        return self._file_system.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        """Read a small metadata file as text."""
        with closing(self._file_system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small metadata file atomically."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Like ``create_text``, but for binary content."""
        temp_path = self._child(f"{name}.draft")
        with closing(self._file_system.create(temp_path, True)) as stream:
            stream.write(content)
        if not self._file_system.rename(temp_path, self._child(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


class ScratchFolder(Folder):
    """A temporary folder in shared storage for one job's intermediate tables.

    Materialized tables survive executor loss and give the optimizer accurate size statistics. The
    folder is created on entering the ``with`` block and deleted on exit, so any result derived from
    its tables must be checkpointed inside the block.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, compression: str | None = None
    ) -> None:
        super().__init__(spark, new_scratch_path(spark, prefix))
        self._compression = compression
        self._numbers = count()

    def __enter__(self) -> Self:
        self._file_system.mkdirs(self._root)
        return self

    def __exit__(self, *_) -> None:
        self._file_system.delete(self._root, True)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, clean up its shuffle files, and read it back."""
        path = f"{self.path}/{next(self._numbers)}"
        with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path, compression=self._compression)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Version:
    """A committed set of data files. ``description`` holds the contents of its metadata file."""

    number: int
    path: str
    description: str
    revision: int = 0

    @property
    def edition(self) -> str:
        """An identifier that is unique to this version and revision."""
        return f"{self.number}.{self.revision}"


class VersionedFolder:
    """A dataset that is replaced by writing each new version to the next numbered subfolder.

    A version is committed by its metadata file, which is written last. Readers therefore never see
    a partial write, a failed job leaves the previous version current, and a job can read the same
    dataset it is replacing. Concurrent writers are not supported. Old versions are never deleted;
    ``superseded`` lists those that a retention policy may remove.
    """

    DESCRIPTION = "_schema.json"
    REVISIONS = "_revisions"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folder = Folder(spark, path)

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for number in sorted(self._numbers(), reverse=True):
            if self._folder.contains(self._description_file(number, 0)):
                revision = self._last_revision(number)
                metadata = self._folder.read_text(
                    self._description_file(number, revision)
                )
                return Version(number, self._path(number), metadata, revision)
        return None

    def publish(
        self, metadata: str, write_fn: Callable[[str], None] | None = None
    ) -> Version:
        """Write a new version with ``write_fn`` and commit it. If omitted, the version is empty."""
        number = max(self._numbers(), default=0) + 1
        if write_fn is not None:
            write_fn(self._path(number))
        self._folder.create_text(self._description_file(number, 0), metadata)
        return Version(number, self._path(number), metadata)

    def revise(self, metadata: str) -> None:
        """Add a metadata revision to the current version when its files are modified in place."""
        version = self.current()
        metadata_file = self._description_file(version.number, version.revision + 1)
        self._folder.create_text(metadata_file, metadata)

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one."""
        current = self.current()
        current_number = current.number if current else 0
        return [
            self._path(number)
            for number in sorted(self._numbers())
            if number < current_number
        ]

    def _numbers(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._folder.names()
            if re.fullmatch(r"v\d{6,}", name)
        ]

    def _last_revision(self, number: int) -> int:
        names = self._folder.names(f"{_version_folder_name(number)}/{self.REVISIONS}")
        return max((int(name) for name in names if name.isdigit()), default=0)

    def _description_file(self, number: int, revision: int) -> str:
        name = f"{self.REVISIONS}/{revision}" if revision else self.DESCRIPTION
        return f"{_version_folder_name(number)}/{name}"

    def _path(self, number: int) -> str:
        return f"{self._folder.path}/{_version_folder_name(number)}"


def _version_folder_name(number: int) -> str:
    return f"v{number:06d}"
