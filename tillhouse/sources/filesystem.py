"""File and metadata operations on any file system Spark supports. No table rows are processed."""

import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_CALLS = 16


class Location:
    """A file or folder, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> "Location":
        return Location(self._spark, self._path.getParent().toString())

    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def as_pattern(self) -> str:
        """Return the path with glob characters escaped, since Spark reads every path as a glob."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_within(self, folder: "Location") -> bool:
        return f"{self}/".startswith(f"{str(folder).rstrip('/')}/")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path)
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def visible_names(self) -> list[str]:
        """Return this folder's entry names, excluding hidden ones starting with ``.`` or ``_``."""
        return [name for name in self.names() if not name.startswith((".", "_"))]

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"Could not create {self}")

    def move_to(self, target: "Location") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file, which must not already exist."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def parallel_map(func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in a thread pool, for I/O-bound file system or catalog calls."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, items))


def merge_folders(moves: Iterable[tuple[Location, Location]]) -> None:
    """Move the remaining files of each source folder into its target. This is idempotent.

    If the target does not exist yet, the whole folder is moved with a single rename.
    """

    def move_folder_or_list_files(
        move: tuple[Location, Location],
    ) -> list[tuple[Location, Location]]:
        source, target = move
        if source.exists() and not target.exists():
            target.parent.make_folder()
            source.move_to(target)
        return [(source / name, target / name) for name in source.visible_names()]

    file_moves = [
        move
        for pending in parallel_map(move_folder_or_list_files, moves)
        for move in pending
    ]
    parallel_map(lambda move: move[0].move_to(move[1]), file_moves)


class ScratchFolder(Location):
    """A new, uniquely named temporary folder. It is the only ``Location`` that can be deleted."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.remove()
            raise


class Journal:
    """A folder of keyed JSON records that tracks a job's progress so that a retry can resume.

    Each record is written once, atomically. Concurrent writers are not supported.
    """

    _SUFFIX = ".json"

    def __init__(self, folder: Location):
        self._folder = folder

    def keys(self) -> list[str]:
        return [
            name.removesuffix(self._SUFFIX) for name in self._folder.visible_names()
        ]

    def get(self, key: object) -> dict | None:
        file = self._folder / f"{key}{self._SUFFIX}"
        return json.loads(file.read_text()) if file.exists() else None

    def put(self, key: object, record: dict) -> None:
        temp_file = self._folder / f".draft-{uuid.uuid4().hex}"
        temp_file.write_text(json.dumps(record, default=str))
        temp_file.move_to(self._folder / f"{key}{self._SUFFIX}")
