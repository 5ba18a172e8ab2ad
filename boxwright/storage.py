"""File-level I/O on shared storage, for files whose names Spark's writers cannot control."""

import io
import json
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyarrow import NativeFile, fs
from pyspark.sql import Column, SparkSession

STAGING_FOLDER = "_staging"
_CLAIM_FILE = "_job.json"
_BYTES_PER_READ = 8 << 20
_URI_AUTHORITY_PATTERN = re.compile(r"[^:]*:(//[^/]*)?")


class FileTarget(NamedTuple):
    """The output location of each row's file: ``<folder>/<path>``."""

    folder: str
    path: Column


def qualify_path(path: str) -> str:
    """Return the fully qualified URI of a path, using the session's default file system."""
    spark = SparkSession.active()
    jvm_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(jvm_path)
        .toString()
    )


def locate(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve ``location`` to a file system and path the same way Spark does.

    Call this on the driver and pass the result to tasks: a path without a scheme resolves against
    the session's default file system, which tasks cannot look up.
    """
    if not re.match(r"[a-zA-Z][\w+.-]*:/", location):
        location = qualify_path(location)
    if location.startswith("file:"):
        return fs.LocalFileSystem(), to_plain_path(location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location.rstrip("/")))


def to_plain_path(location: str) -> str:
    """Strip the ``file:`` scheme and trailing slashes from ``location`` for use by other tools."""
    return re.sub(r"^file:(//)?", "", location).rstrip("/")


def to_absolute_path(location: str) -> str:
    """Return ``location`` as an absolute path, normalized with ``to_plain_path``."""
    return to_plain_path(qualify_path(location))


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def make_file_opener(location: str) -> Callable[[str], NativeFile]:
    """Return a function that tasks can use to open any Spark URI on ``location``'s file system.

    As in Spark, files are decompressed based on their extension.
    """
    authority = _URI_AUTHORITY_PATTERN.match(qualify_path(location))[0]
    filesystem, root = locate(f"{authority}/root")
    root = root.removesuffix("/root")
    return lambda uri: filesystem.open_input_stream(
        root + uri[_URI_AUTHORITY_PATTERN.match(uri).end() :]
    )


def exists(location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = locate(location)
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def list_names(folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it does not exist."""
    filesystem, path = locate(folder)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return [entry.base_name for entry in entries]


def read_text(location: str) -> str:
    """Read a small text file, such as a descriptor."""
    filesystem, path = locate(location)
    with filesystem.open_input_file(path) as file:
        return file.read().decode()


def write_text(folder: str, name: str, text: str) -> None:
    """Write a small text file, such as a descriptor."""
    with OutputFolder(folder).writer() as write:
        write(name, [text.encode()])


def claim_folder(folder: str, job: str, /, **settings) -> None:
    """Reserve an output directory for a specific job and its settings.

    Rerunning with the same job and settings is allowed. Otherwise a non-empty directory raises
    ``FileExistsError``, so a job cannot overwrite an input or mix its files with those of a
    differently configured run.
    """
    claim_json = json.dumps({"job": job, **settings}, sort_keys=True)
    existing_names = set(list_names(folder)) - {STAGING_FOLDER}
    if not existing_names:
        write_text(folder, _CLAIM_FILE, claim_json)
    elif (
        _CLAIM_FILE not in existing_names
        or read_text(f"{folder}/{_CLAIM_FILE}") != claim_json
    ):
        raise FileExistsError(
            f"{folder} holds other content; choose a new output folder"
        )


class InputFolder:
    """An input directory with chunked and ranged reads by relative path. Safe to send to tasks."""

    def __init__(self, location: str):
        self._filesystem, self._root = locate(location)

    def has(self, relative_path: str) -> bool:
        """Return whether a file exists at ``relative_path``."""
        return self._filesystem.get_file_info(f"{self._root}/{relative_path}").is_file

    def open(self, relative_path: str) -> "RangedFile":
        """Open a file for random-access reads."""
        file = self._filesystem.open_input_file(f"{self._root}/{relative_path}")
        return RangedFile(file, relative_path)

    def chunks(self, relative_path: str) -> Iterator[bytes]:
        """Yield a file's contents in chunks of at most ``_BYTES_PER_READ`` bytes."""
        with self._filesystem.open_input_file(f"{self._root}/{relative_path}") as file:
            while chunk := file.read(min(file.size() - file.tell(), _BYTES_PER_READ)):
                yield chunk


class RangedFile(io.RawIOBase):
    """A seekable binary file that fetches only the requested ranges and tracks ``bytes_read``."""

    def __init__(self, file: NativeFile, name: str):
        self._file = file
        self.name = name
        self.bytes_read = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = self._file.readinto(buffer)
        self.bytes_read += n_bytes
        return n_bytes

    def close(self) -> None:
        self._file.close()
        super().close()


class OutputFolder:
    """An output directory in which each file is written atomically. Safe to send to tasks."""

    def __init__(self, location: str):
        self._filesystem, self._root = locate(location)

    @contextmanager
    def writer(self) -> Iterator[Callable[[str, Iterable[bytes]], None]]:
        """Yield ``write(relative_path, chunks)``, which stages a file and moves it into place.

        Each writer has its own staging directory, so concurrent attempts of a task never share a
        file and tasks do not contend for a single directory lock.
        """
        staging_dir = f"{self._root}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
        staging_path = f"{staging_dir}/draft"
        created_dirs = set()

        def write(relative_path: str, chunks: Iterable[bytes]) -> None:
            if {"", ".", ".."} & set(relative_path.split("/")):
                raise ValueError(
                    f"{relative_path!r} does not name a file inside the output folder"
                )
            target_path = f"{self._root}/{relative_path}"
            for folder in {staging_dir, target_path.rpartition("/")[0]} - created_dirs:
                self._filesystem.create_dir(folder)
                created_dirs.add(folder)
            with self._filesystem.open_output_stream(
                staging_path, compression=None
            ) as file:
                file.writelines(chunks)
            self._filesystem.move(staging_path, target_path)

        try:
            yield write
        finally:
            if staging_dir in created_dirs:
                self._filesystem.delete_dir(staging_dir)
