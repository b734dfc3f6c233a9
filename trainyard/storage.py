"""Shared storage paths, usable on both the driver and executors.

Spark's built-in file sources ignore names starting with ``_`` or ``.``, skip empty files and never
return directories, so jobs that need an exact view of a directory tree use ``pyarrow.fs``.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq

from trainyard import stores
from trainyard.stores import LOCAL_STORE

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?(/.*)?", re.DOTALL)
_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class FileStatus(NamedTuple):
    is_dir: bool
    size_bytes: int
    mtime_ms: int | None


_DIRECTORY_STATUS = FileStatus(is_dir=True, size_bytes=0, mtime_ms=None)

LINK_STATUS = FileStatus(is_dir=False, size_bytes=0, mtime_ms=None)
"""Sentinel status in directory listings for a symlink that does not resolve to a regular file."""

# Hold references to failed uploads: closing or garbage-collecting one would commit partial data.
_abandoned_uploads: list[pa.NativeFile] = []


@dataclass(frozen=True)
class Location:
    """A file or directory, identified by a store (e.g. ``file:`` or ``s3a://bucket``) and a path.

    Paths are literal: no escaping, unescaping or glob expansion is applied.
    """

    store: str
    path: str

    @staticmethod
    def of(value: PathLike) -> Location:
        """Parse a URI. A path without a scheme refers to a file system mounted on every node."""
        if isinstance(value, Location):
            return value
        if is_blank(value):
            raise ValueError("a path must not be blank")
        text = os.fspath(value)
        match = _URI_PATTERN.fullmatch(text)
        scheme, authority, path = (
            match.groups("") if match else ("file", "", os.path.abspath(text))
        )
        store = (
            LOCAL_STORE
            if scheme.lower() == "file"
            else f"{scheme.lower()}://{authority}"
        )
        return Location(store, posixpath.normpath("/" + path.lstrip("/")).rstrip("/"))

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, rel_path: str) -> Location:
        parts = [part for part in rel_path.split("/") if part not in ("", ".")]
        if rel_path.startswith("/") or ".." in parts:
            raise ValueError(f"{rel_path!r} does not lie below {self}")
        return type(self)(self.store, "/".join([self.path, *parts]))

    @property
    def uri(self) -> str:
        return self.store + (self.path or "/")

    @property
    def literal_pattern(self) -> str:
        """The glob-escaped URI, so Spark readers do not expand ``[``, ``{`` and ``*``."""
        return _GLOB_CHAR_PATTERN.sub(r"\\\g<0>", self.uri)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(self.store, self.path.rpartition("/")[0])

    @property
    def is_local(self) -> bool:
        return self.store == LOCAL_STORE

    def resolve(self) -> tuple[pafs.FileSystem, str]:
        """Return the PyArrow file system and this location's path within it."""
        filesystem, base_path = stores.connect(self.store)
        return filesystem, (base_path + self.path) or "/"

    def pieces(self) -> tuple[str, ...]:
        """Return the store and path components, with scheme aliases and local symlinks resolved."""
        path = os.path.realpath(self.path or "/") if self.is_local else self.path
        return (stores.canonicalize_store(self.store), *filter(None, path.split("/")))

    def status(self) -> FileStatus | None:
        """Return the file status, or ``None`` if the path does not exist."""
        filesystem, path = self.resolve()
        return _to_file_status(filesystem.get_file_info(path))

    def exists(self) -> bool:
        return self.status() is not None

    def children(self) -> Iterator[tuple[str, FileStatus | None]]:
        """Yield each directory entry's name, with its status if available without extra I/O.

        Mounted file systems are scanned lazily, leaving the expensive per-file stat calls for the
        caller to distribute across tasks. Symlinks to files are treated as files, and other
        symlinks get ``LINK_STATUS``. Pipes and devices are skipped. A missing directory yields
        nothing.
        """
        filesystem, path = self.resolve()
        if not self.is_local:
            for info in filesystem.get_file_info(
                pafs.FileSelector(path, allow_not_found=True)
            ):
                yield info.base_name, _to_file_status(info)
            return
        with contextlib.suppress(FileNotFoundError, NotADirectoryError), os.scandir(
            path
        ) as scan:
            for entry in scan:
                if entry.is_dir(follow_symlinks=False):
                    yield entry.name, _DIRECTORY_STATUS
                elif entry.is_file():
                    yield entry.name, None
                elif entry.is_symlink():
                    yield entry.name, LINK_STATUS

    def open(self) -> pa.NativeFile:
        """Open the file for random-access reading."""
        filesystem, path = self.resolve()
        return filesystem.open_input_file(path)

    def read_bytes(self) -> bytes:
        with self.open() as file:
            return file.read()

    def make_dir(self) -> None:
        filesystem, path = self.resolve()
        filesystem.create_dir(path, recursive=True)

    def create(
        self, mtime_ms: int | None = None
    ) -> contextlib.AbstractContextManager[BinaryIO]:
        """Create or overwrite the file, creating parent directories as needed.

        Data is written to a temp file and then renamed, so an existing file stays intact until the
        write completes. The temp path depends only on the target, so a retried task or restarted
        job overwrites any partial output from a killed attempt. S3 needs no temp file because an
        incomplete upload has no effect. ``mtime_ms`` is only applied on mounted file systems.
        """
        return (
            _create_mounted(self, mtime_ms) if self.is_local else _create_remote(self)
        )

    def write_bytes(
        self, content: bytes | pa.Buffer, mtime_ms: int | None = None
    ) -> None:
        with self.create(mtime_ms) as stream:
            stream.write(content)

    def write_parquet(self, table: pa.Table) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.write_bytes(buffer.getvalue())


PathLike = str | os.PathLike | Location


class OverlapError(ValueError):
    """Raised when two of a job's directories are identical or one is nested in the other."""


def is_blank(path: PathLike | None) -> bool:
    """Return whether a path is ``None``, empty, or only spaces and control characters."""
    return path is None or (isinstance(path, str) and all(char <= " " for char in path))


def require_disjoint(*locations: Location | None) -> None:
    """Raise ``OverlapError`` if any of the locations equals or contains another."""
    sorted_paths = sorted(
        (loc.pieces(), loc.uri) for loc in locations if loc is not None
    )
    for (outer, outer_uri), (inner, inner_uri) in zip(sorted_paths, sorted_paths[1:]):
        if inner[: len(outer)] == outer:
            raise OverlapError(f"{inner_uri} overlaps {outer_uri}")


def _to_file_status(info: pafs.FileInfo) -> FileStatus | None:
    if info.type == pafs.FileType.NotFound:
        return None
    if info.type == pafs.FileType.Directory:
        return _DIRECTORY_STATUS
    mtime_ms = None if info.mtime_ns is None else info.mtime_ns // 1_000_000
    return FileStatus(is_dir=False, size_bytes=info.size or 0, mtime_ms=mtime_ms)


def _get_temp_path(path: str) -> str:
    parent_dir, _, name = path.rpartition("/")
    return f"{parent_dir}/.{hashlib.sha256(name.encode()).hexdigest()[:24]}.part"


@contextlib.contextmanager
def _create_mounted(file: Location, mtime_ms: int | None) -> Iterator[BinaryIO]:
    """Write a file on a mounted file system using a temp file and an atomic rename.

    After an executor is lost, two task attempts may write to the same temp file concurrently. Both
    write identical bytes at identical offsets, so as long as neither truncates on open, the file
    is complete when the first attempt finishes, regardless of the other's outcome.
    """
    temp_path = _get_temp_path(file.path)
    if not os.path.isdir(file.parent.path):
        file.parent.make_dir()
    fd = os.open(temp_path, os.O_WRONLY | os.O_CREAT, 0o666)
    try:
        with open(fd, "wb") as stream:
            yield stream
            stream.truncate()
            if mtime_ms is not None:
                os.utime(fd, ns=(mtime_ms * 1_000_000,) * 2)
            temp_stat = os.fstat(fd)
        try:
            os.replace(temp_path, file.path)
        except FileNotFoundError:
            if not os.path.samestat(temp_stat, os.stat(file.path)):
                raise
    except Exception:
        with contextlib.suppress(OSError):
            os.unlink(temp_path)
        raise


@contextlib.contextmanager
def _create_remote(file: Location) -> Iterator[BinaryIO]:
    filesystem, path = file.resolve()
    write_path = path if filesystem.type_name == "s3" else _get_temp_path(path)
    try:
        stream = filesystem.open_output_stream(write_path, compression=None)
    except FileNotFoundError:
        file.parent.make_dir()
        stream = filesystem.open_output_stream(write_path, compression=None)
    try:
        yield stream
        stream.close()
        if write_path != path:
            filesystem.move(write_path, path)
    except BaseException:
        if write_path == path:
            _abandoned_uploads.append(stream)
        else:
            with contextlib.suppress(OSError):
                stream.close()
            with contextlib.suppress(OSError):
                filesystem.delete_file(write_path)
        raise
