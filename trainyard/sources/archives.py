"""Extract zip, tar and gzipped tar archives, detecting the format by content, not by file name.

Each archive is fully validated first, so a corrupt download yields no files. Every result has one
row per ``archive_name`` and ``member``, with an ``outcome``:

``extracted``
    A regular file. A leading ``./`` is stripped, and the last entry is kept for duplicate names.
``directory``
    A directory; its name ends in a slash.
``rejected``
    A link, a special file, an absolute path, or a path with ``..`` (path traversal).
``unreadable``
    An invalid or truncated archive, reported as a single row with an empty member name.
"""

from __future__ import annotations

import errno
import functools
import gzip
import io
import itertools
import lzma
import re
import stat
import struct
import tarfile
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    floor,
    max_by,
    substring_index,
)

from trainyard.scratch import materialize_with_totals, create_scratch_folder
from trainyard.sources.files import read_chunks, get_entry_location
from trainyard.storage import Location, PathLike
from trainyard.tasks import MAX_TASKS, Row, map_rows, compute_task_count

# Archive files are extracted in slices of about this many bytes.
SLICE_BYTES = 128 << 20

MEMBER_SCHEMA = "archive_name string, member string, outcome string, size_bytes long"
# Size of the end-of-central-directory record plus the maximum comment length.
_MAX_EMPTY_ZIP_BYTES = 22 + 0xFFFF
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    RuntimeError,
    ValueError,
)
_INVALID_NAME_ERRNOS = {errno.EEXIST, errno.EISDIR, errno.ENOTDIR, errno.ENAMETOOLONG}


def extract_archives(archives: DataFrame) -> DataFrame:
    """Unpack rows of ``archive_name`` and ``content`` into member rows with their ``content``."""

    def extract_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            archive, members = _index_archive(
                row["archive_name"], io.BytesIO(row["content"] or b"")
            )
            yield from _read_members(archive, members)

    rows = archives.select("archive_name", "content")
    return map_rows(rows, extract_partition, f"{MEMBER_SCHEMA}, content binary")


def unpack_archive_rows(archives: DataFrame, target: PathLike) -> DataFrame:
    """Lazily unpack rows of ``archive_name`` and ``content`` into ``target/<archive_name>/``.

    Files are written when the returned report is evaluated. Supports batch and streaming input.
    """
    folder = Location.of(target)

    def unpack_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for row in rows:
            archive, members = _index_archive(
                row["archive_name"], io.BytesIO(row["content"] or b"")
            )
            yield from _write_members(archive, members, folder)

    return map_rows(
        archives.select("archive_name", "content"), unpack_partition, MEMBER_SCHEMA
    )


def unpack_archive_files(
    manifest: DataFrame, target: PathLike, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Lazily unpack the archives in a manifest into ``target/<rel_path>/``.

    Archives are validated eagerly, and files are written when the returned report is evaluated.
    Creating a file costs far more than reading it from an archive, so members are partitioned into
    slices to spread a single large archive across many tasks. Gzip streams have no random access,
    so any that are larger than a slice are decompressed to scratch storage first.
    """
    write_members = functools.partial(_write_members, folder=Location.of(target))
    return _map_archive_slices(manifest, write_members, MEMBER_SCHEMA, slice_bytes)


def extract_archive_files(
    manifest: DataFrame, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Unpack the archives in a manifest into member rows with their ``content``, slice by slice."""
    return _map_archive_slices(
        manifest, _read_members, f"{MEMBER_SCHEMA}, content binary", slice_bytes
    )


def _map_archive_slices(
    manifest: DataFrame,
    process_slice: Callable[..., Iterator[Row]],
    schema: str,
    slice_bytes: int,
) -> DataFrame:
    """Validate each archive, then call ``process_slice(archive, members)`` on its slices."""

    def process_partition(rows: Iterator[Row]) -> Iterator[Row]:
        for (_, source), members in itertools.groupby(
            rows, itemgetter("archive_name", "source")
        ):
            if source is None:
                yield from process_slice(None, members)
                continue
            with io.BufferedReader(Location.of(source).open()) as file:
                yield from process_slice(_open_archive(file), members)

    entries, totals = materialize_with_totals(
        _entries(manifest, slice_bytes), size=F.sum("size_bytes")
    )
    unreadable = entries.filter(col("outcome") == "unreadable")
    members = (
        entries.join(unreadable, ["root", "archive_name"], "left_anti")
        .groupBy("source", "member")
        .agg(max_by(F.struct(*entries.columns), "position").alias("last"))
        .select("last.*")
        .unionByName(unreadable)
    )
    task_count = compute_task_count(
        manifest.sparkSession, MAX_TASKS, (totals["size"] or 0) / slice_bytes
    )
    slices = members.repartition(
        task_count, "archive_name", floor(col("offset") / slice_bytes)
    )
    return map_rows(
        slices.sortWithinPartitions("archive_name", "source", "offset"),
        process_partition,
        schema,
    )


def _entries(manifest: DataFrame, slice_bytes: int) -> DataFrame:
    """Return the ``_classify_members`` rows with their ``position`` and ``source`` file.

    Rows are streamed rather than buffered, so a tar archive may have any number of members.
    """
    scratch_folder = create_scratch_folder(manifest.sparkSession, "inflated")

    def scan_archive(entry: Row) -> Iterator[Row]:
        name = entry["rel_path"]
        source = get_entry_location(entry)
        try:
            if entry["size_bytes"] > slice_bytes:
                source = _ensure_seekable(source, scratch_folder)
            with io.BufferedReader(source.open()) as file:
                for position, member in enumerate(
                    _classify_members(name, _open_archive(file))
                ):
                    yield {**member, "source": source.uri, "position": position}
        except _CORRUPT_ARCHIVE_ERRORS:
            yield _make_member_row(name, "", "unreadable")

    def scan_partition(entries: Iterator[Row]) -> Iterator[Row]:
        return (
            {**member, "root": entry["root"]}
            for entry in entries
            for member in scan_archive(entry)
        )

    file_count, total_bytes = manifest.agg(count("*"), F.sum("size_bytes")).first()
    task_count = compute_task_count(
        manifest.sparkSession, file_count, (total_bytes or 0) / slice_bytes
    )
    schema = f"{MEMBER_SCHEMA}, root string, source string, position long, offset long"
    return map_rows(
        manifest.select("root", "rel_path", "size_bytes").repartition(task_count),
        scan_partition,
        schema,
    )


def _ensure_seekable(archive: Location, folder: Location) -> Location:
    """Return ``archive``, or a decompressed copy in ``folder`` if it is a gzipped tar."""
    with io.BufferedReader(archive.open()) as file:
        if _open_archive(file).has_random_access:
            return archive
        file.seek(0)
        decompressed = folder / uuid.uuid4().hex
        with decompressed.create() as stream:
            stream.writelines(read_chunks(gzip.GzipFile(fileobj=file, mode="rb")))
    return decompressed


def summarize_archives(
    archives: DataFrame, report: DataFrame, unpacked_files: DataFrame
) -> DataFrame:
    """Summarize the failures in ``report`` and the files actually present per ``archive_name``.

    ``unpacked_files`` is a manifest of the files in the folder the archives were unpacked into.
    """
    outcomes = report.groupBy("archive_name").agg(
        bool_and(col("outcome") != "unreadable").alias("readable"),
        count_if(col("outcome") == "rejected").alias("rejected_members"),
    )
    file_stats = unpacked_files.groupBy(
        substring_index("rel_path", "/", 1).alias("archive_name")
    ).agg(count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    defaults = {"readable": True, "files": 0, "total_bytes": 0, "rejected_members": 0}
    return (
        archives.join(outcomes, "archive_name", "left")
        .join(file_stats, "archive_name", "left")
        .select("archive_name", *defaults)
        .fillna(defaults)
    )


class _MemberHeader(NamedTuple):
    name: str
    is_dir: bool
    is_file: bool
    offset: int
    size_bytes: int


class _ZipReader:
    has_random_access = True

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        self._entries = {
            entry.header_offset: entry for entry in self._archive.infolist()
        }
        file_size = file.seek(0, io.SEEK_END)
        if not all(0 <= offset < file_size for offset in self._entries):
            raise zipfile.BadZipFile("a member lies outside the file")

    def scan(self) -> Iterator[_MemberHeader]:
        for offset, entry in self._entries.items():
            try:
                size_bytes = _drain(self.open(offset))
            except OSError as error:
                # Only the message distinguishes corrupt bzip2 data from a retryable storage error.
                if str(error) != "Invalid data stream":
                    raise
                raise zipfile.BadZipFile(str(error)) from error
            is_file = stat.S_IFMT(entry.external_attr >> 16) in (0, stat.S_IFREG)
            yield _MemberHeader(
                entry.filename, entry.is_dir(), is_file, offset, size_bytes
            )

    def open(self, offset: int) -> BinaryIO:
        return self._archive.open(self._entries[offset])


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a missing or corrupt header, which ``tarfile`` would treat as end of archive."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except tarfile.EOFHeaderError:
            raise
        except tarfile.HeaderError as error:
            raise tarfile.ReadError(str(error)) from error


class _TarReader:
    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._archive = tarfile.open(
            fileobj=stream,
            mode="r:",
            tarinfo=_StrictTarInfo,
            encoding="utf-8",
            errors="replace",
        )
        self.has_random_access = not isinstance(stream, gzip.GzipFile)

    def scan(self) -> Iterator[_MemberHeader]:
        while entry := self._archive.next():
            # TarFile would otherwise cache every header it reads.
            self._archive.members.clear()
            yield _MemberHeader(
                entry.name, entry.isdir(), entry.isfile(), entry.offset, entry.size
            )
        _drain(self._stream)

    def open(self, offset: int) -> BinaryIO:
        self._stream.seek(offset)
        return self._archive.extractfile(tarfile.TarInfo.fromtarfile(self._archive))


def _drain(stream: BinaryIO) -> int:
    """Read to EOF, which triggers zip and gzip checksum verification, and return the byte count."""
    return sum(map(len, read_chunks(stream)))


def _open_archive(file: BinaryIO) -> _ZipReader | _TarReader:
    magic = file.read(4)
    file.seek(0)
    if magic == b"PK\x03\x04":
        return _ZipReader(file)
    if magic == b"PK\x05\x06":
        # For an empty zip, zipfile seeks before the start of the file, which Arrow files reject.
        return _ZipReader(io.BytesIO(file.read(_MAX_EMPTY_ZIP_BYTES)))
    return _TarReader(
        gzip.GzipFile(fileobj=file, mode="rb") if magic[:2] == b"\x1f\x8b" else file
    )


def _is_safe_member_path(name: str) -> bool:
    parts = set(name.split("/")) - {"", "."}
    return (
        bool(parts)
        and ".." not in parts
        and not name.startswith("/")
        and "\0" not in name
    )


def _make_member_row(
    archive_name: str,
    member: str,
    outcome: str,
    offset: int = 0,
    size_bytes: int | None = None,
) -> Row:
    member_fields = {"member": member, "outcome": outcome, "size_bytes": size_bytes}
    return {"archive_name": archive_name, "offset": offset, **member_fields}


def _classify_members(
    archive_name: str, archive: _ZipReader | _TarReader
) -> Iterator[Row]:
    """Scan the whole archive and assign an outcome to each entry, including duplicate names."""
    for header in archive.scan():
        name = re.sub(r"\A(\./)+", "", header.name)
        if header.is_dir:
            if _is_safe_member_path(name):
                yield _make_member_row(
                    archive_name, name.rstrip("/") + "/", "directory", header.offset
                )
        elif header.is_file and _is_safe_member_path(name):
            yield _make_member_row(
                archive_name, name, "extracted", header.offset, header.size_bytes
            )
        else:
            yield _make_member_row(archive_name, name, "rejected", header.offset)


def _index_archive(
    archive_name: str, file: BinaryIO
) -> tuple[_ZipReader | _TarReader | None, list[Row]]:
    """Return a reader and the deduplicated members, by offset, of an archive that fits in a row."""
    try:
        archive = _open_archive(file)
        members = {
            row["member"]: row for row in _classify_members(archive_name, archive)
        }
    except _CORRUPT_ARCHIVE_ERRORS:
        return None, [_make_member_row(archive_name, "", "unreadable")]
    return archive, sorted(members.values(), key=itemgetter("offset"))


def _read_members(
    archive: _ZipReader | _TarReader | None, members: Iterable[Row]
) -> Iterator[Row]:
    for member in members:
        if member["outcome"] == "extracted":
            yield {**member, "content": archive.open(member["offset"]).read()}
        else:
            yield member


def _write_members(
    archive: _ZipReader | _TarReader | None, members: Iterable[Row], folder: Location
) -> Iterator[Row]:
    """Write members under ``folder``, rejecting any whose path the file system cannot create."""
    for member in members:
        if member["outcome"] in ("extracted", "directory"):
            target = folder / member["archive_name"] / member["member"]
            try:
                if member["outcome"] == "directory":
                    target.make_dir()
                else:
                    with target.create() as stream:
                        stream.writelines(read_chunks(archive.open(member["offset"])))
            except OSError as error:
                if error.errno not in _INVALID_NAME_ERRNOS:
                    raise
                member = {**member, "outcome": "rejected", "size_bytes": None}
        yield member
