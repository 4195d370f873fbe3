"""Access files by object key from Spark tasks, on any store that ``pyarrow.fs`` supports.

Spark's ``binaryFile`` source is not a substitute: it is read-only, skips empty files and names that
start with ``_`` or ``.``, and holds the entire listing in one process.
"""

import errno
import hashlib
import json
import os
import uuid
from base64 import urlsafe_b64encode
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyarrow import NativeFile, fs
from pyspark import SparkContext

# Hadoop-to-Arrow URI scheme mapping, and the file systems that have real directories.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_HIERARCHICAL = ("local", "hdfs")

_MAX_CONCURRENT_REQUESTS = 16

# Reserved file name prefixes mark an escaped key segment, its continuation, a partial write, or deduplicated
# content shared between keys.
_RESERVED = "_$"
_ESCAPED = f"{_RESERVED}="
_CONTINUED = f"{_RESERVED}+"
_PARTIAL = f"{_RESERVED}~"
_POOLED = f"{_RESERVED}@"
_MAX_NAME_LENGTH = 255


def _escape(segment: str) -> str:
    is_valid = (
        segment not in ("", ".", "..")
        and "\0" not in segment
        and len(segment.encode()) <= _MAX_NAME_LENGTH
    )
    if is_valid and not segment.startswith(_RESERVED):
        return segment
    encoded = quote(segment, safe="")
    chunk_size = _MAX_NAME_LENGTH - len(_ESCAPED)
    return _ESCAPED + f"/{_CONTINUED}".join(
        encoded[i : i + chunk_size] for i in range(0, len(encoded), chunk_size)
    )


def key_to_path(key: str) -> str:
    """Convert an object key to a file system path, escaping segments that are invalid or reserved file names.

    Escaping allows folder markers to be stored and prevents a key containing ``..`` from leaving its bucket.
    """
    return "/".join(map(_escape, key.split("/")))


def path_to_key(path: str) -> str:
    """Convert a file system path back to an object key. Inverse of ``key_to_path``."""
    names = path.replace(f"/{_CONTINUED}", "").split("/")
    return "/".join(
        unquote(name[len(_ESCAPED) :]) if name.startswith(_ESCAPED) else name
        for name in names
    )


def as_uri(location: str) -> str:
    """Qualify a plain path against the default file system, as Spark does, so all tasks resolve it identically."""
    if ":/" in location:
        return location
    if sc := SparkContext._active_spark_context:
        path = sc._jvm.org.apache.hadoop.fs.Path(location)
        default_fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
        if default_fs.getScheme() != "file":
            return default_fs.makeQualified(path).toString()
    return f"file:{os.path.abspath(location)}"


def _is_local(root: str) -> bool:
    return as_uri(root).startswith("file:")


def _content_addressed_name(body: bytes) -> str:
    """Build a name from 176 bits of the SHA-256. Kept short as ext4 symlinks under 60 bytes use no disk block."""
    digest = hashlib.sha256(body).digest()
    return f"{digest[0]:02x}/{_POOLED}{urlsafe_b64encode(digest[1:22]).decode()}"


def _is_pool_link(path: str) -> bool:
    try:
        return os.readlink(path).rpartition("/")[2].startswith(_POOLED)
    except OSError as exc:
        if exc.errno not in (errno.EINVAL, errno.ENOENT, errno.ENOTDIR):
            raise
        return False


class DirectoryEntry(NamedTuple):
    """A root-relative path, with size and modification time (epoch microseconds) if the listing includes them."""

    path: str
    size: int | None = None
    modified: int | None = None
    is_directory: bool = False


class FileTree:
    """The files under one root. Object stores use keys as is; hierarchical file systems need ``key_to_path``."""

    ESCAPED = _ESCAPED

    def __init__(self, root: str):
        scheme, _, rest = as_uri(root).partition(":")
        if scheme == "file":
            self._fs = fs.LocalFileSystem()
            base = "/" + rest.lstrip("/")
        else:
            self._fs, base = fs.FileSystem.from_uri(
                f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
            )
        self._base = base.rstrip("/") + "/"
        self._has_directories = self._fs.type_name in _HIERARCHICAL
        self._known_directories: set[str] = set()
        self._ways_to_pools: dict[str, str] = {}

    def path_of(self, key: str) -> str:
        """Return the root-relative path of a key in this store."""
        return key_to_path(key) if self._has_directories else key

    def key_of(self, path: str) -> str:
        """Return the key for a root-relative path. Inverse of ``path_of``."""
        return path_to_key(path) if self._has_directories else path

    def _path(self, key: str) -> str:
        return self._base + self.path_of(key)

    def _is_marker(self, key: str) -> bool:
        """Return whether the key is an object store folder marker, which Arrow exposes only as a directory."""
        return not self._has_directories and key.endswith("/")

    def has_root(self) -> bool:
        """Return whether the root directory exists."""
        return (
            self._fs.get_file_info(self._base.rstrip("/") or "/").type
            == fs.FileType.Directory
        )

    def create_root(self) -> None:
        """Create the root directory so that the store exists even when empty."""
        self._fs.create_dir(self._base.rstrip("/"))

    def exists(self, key: str) -> bool:
        """Return whether a file or directory exists at this key."""
        return self._fs.get_file_info(self._path(key)).type != fs.FileType.NotFound

    def stat(self, key: str) -> tuple[int, int] | None:
        """Return size and mtime in epoch microseconds, or None if missing. Pool symlinks use their own mtime."""
        path = self._path(key)
        info = self._fs.get_file_info(path)
        if self._fs.type_name == "local" and _is_pool_link(path):
            if not info.is_file:
                raise FileNotFoundError(f"the pool has lost the bytes of {path}")
            return info.size, os.lstat(path).st_mtime_ns // 1000
        return (info.size, info.mtime_ns // 1000) if info.is_file else None

    def children(self, directory: str) -> Iterator[DirectoryEntry]:
        """Yield the entries of a root-relative directory in the store's listing order."""
        path = (self._base + directory).rstrip("/") or "/"
        for entry in (
            self._stream_local(path)
            if self._fs.type_name == "local"
            else self._list_remote(path)
        ):
            is_internal = self._has_directories and entry.path.rpartition("/")[
                2
            ].startswith((_PARTIAL, _POOLED))
            if not is_internal and entry.path != self._base:
                yield entry._replace(path=entry.path[len(self._base) :])

    @staticmethod
    def _stream_local(path: str) -> Iterator[DirectoryEntry]:
        """List a local directory lazily, avoiding Arrow's per-entry memory and stat cost on large directories."""
        try:
            with os.scandir(path) as entries:
                valid_entries = (
                    e
                    for e in entries
                    if e.is_dir() or e.is_file() or _is_pool_link(e.path)
                )
                yield from (
                    DirectoryEntry(e.path, is_directory=e.is_dir())
                    for e in valid_entries
                )
        except (FileNotFoundError, NotADirectoryError):
            return

    def _list_remote(self, path: str) -> Iterator[DirectoryEntry]:
        file_infos = self._fs.get_file_info(fs.FileSelector(path, allow_not_found=True))
        for info in file_infos:
            yield DirectoryEntry(
                info.path,
                info.size,
                info.mtime_ns and info.mtime_ns // 1000,
                not info.is_file,
            )
        if not file_infos and not self._has_directories:
            # On an object store, an empty directory can only be a folder marker.
            info = self._fs.get_file_info(path)
            if info.type == fs.FileType.Directory:
                yield DirectoryEntry(
                    path.rstrip("/") + "/", 0, (info.mtime_ns or 0) // 1000
                )

    def open(self, key: str) -> NativeFile:
        """Open a file for random-access reading."""
        return self._fs.open_input_file(self._path(key))

    def read(self, key: str, limit: int | None = None) -> bytes | None:
        """Return a file's bytes, or None if missing or access is denied. Other errors propagate so Spark retries."""
        try:
            if self._is_marker(key):
                return b"" if self.exists(key[:-1]) else None
            with self.open(key) as stream:
                return stream.read(limit)
        except (FileNotFoundError, PermissionError):
            return None

    def read_json(self, key: str) -> dict | None:
        """Parse a small JSON file, or return None if it is missing. Permission errors propagate."""
        try:
            with self.open(key) as stream:
                return json.loads(stream.read())
        except FileNotFoundError:
            return None

    def write(self, key: str, chunks: Iterable[bytes]) -> None:
        """Atomically create or overwrite a file. Readers see either the old or the complete new content."""
        if self._is_marker(key):
            if any(chunks):
                raise OSError(
                    "a folder marker with content cannot be written to an object store"
                )
            self._fs.create_dir(self._path(key[:-1]))
            return
        metadata = (
            {"Content-Type": "application/json"} if key.endswith(".json") else None
        )

        def write_chunks(path: str) -> None:
            with self._fs.open_output_stream(
                path, compression=None, metadata=metadata
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)

        self._publish(key, write_chunks, may_break_off=not isinstance(chunks, Sequence))

    def write_pooled(
        self, key: str, body: bytes, pool: "FileTree", mtime_micros: int | None = None
    ) -> bool:
        """Write a file, deduplicating its content against ``pool``. Return whether the stores support this.

        The first key with this content is a regular file, hard-linked into the pool. Later keys are symlinks to
        the pooled file, each with its own modification time. Overwriting one key does not affect the others.
        """
        if not self._fs.type_name == pool._fs.type_name == "local":
            return False
        path = self._path(key)
        pooled_name = _content_addressed_name(body)
        directory = path.rpartition("/")[0]
        path_to_root = "../" * path.count("/", len(self._base))
        target = f"{path_to_root}{self._way_to(pool)}/{pooled_name}"

        def write_and_link(temp_path: str) -> None:
            with open(temp_path, "xb") as file:
                file.write(body)
            pool._create_directory(pool._base + pooled_name.partition("/")[0])
            # Another task may have won the race, or hard links may be unsupported. The file is complete either way.
            with suppress(OSError):
                os.link(temp_path, pool._base + pooled_name)

        self._create_directory(directory)
        if not (os.path.isfile(f"{directory}/{target}") and self._symlink(key, target)):
            self._publish(key, write_and_link)
        if mtime_micros is not None:
            os.utime(
                path,
                ns=(mtime_micros * 1000, mtime_micros * 1000),
                follow_symlinks=False,
            )
        return True

    def _way_to(self, pool: "FileTree") -> str:
        if pool._base not in self._ways_to_pools:
            self._ways_to_pools[pool._base] = os.path.relpath(
                *map(os.path.realpath, (pool._base, self._base))
            )
        return self._ways_to_pools[pool._base]

    def _symlink(self, key: str, target: str) -> bool:
        try:
            try:
                os.symlink(target, self._path(key))
            except FileExistsError:
                self._publish(key, lambda temp_path: os.symlink(target, temp_path))
        except OSError:
            return False
        return True

    def copy(self, key: str, source: "FileTree", source_key: str) -> None:
        """Copy a file into this tree. Copies within one store are server-side, so no bytes pass through the task."""
        if source._is_marker(source_key):
            self.write(key, [])
        elif self._fs.equals(source._fs):
            self._publish(
                key, lambda path: self._fs.copy_file(source._path(source_key), path)
            )
        else:
            with source.open(source_key) as stream:
                self.write(key, [stream.read()])

    def link(self, key: str, source: "FileTree", source_key: str) -> bool:
        """Hard-link a file into this tree, using no extra space. Return whether the link succeeded.

        Both keys share a modification time. Overwriting one key does not affect the other.
        """
        if not self._fs.type_name == source._fs.type_name == "local":
            return False
        source_path = source._path(source_key)
        path = self._path(key)
        try:
            # Pool symlinks are relative, so they would dangle in another directory.
            if _is_pool_link(source_path):
                return False
            self._create_directory(path.rpartition("/")[0])
            try:
                os.link(source_path, path)
            except FileExistsError:
                # Renaming a hard link onto another link to the same file would leave both names in place.
                if not os.path.samefile(source_path, path):
                    self._publish(
                        key, lambda temp_path: os.link(source_path, temp_path)
                    )
        except OSError:
            return False
        return True

    def set_modified(self, key: str, mtime_micros: int) -> None:
        """Set a file's modification time. Supported only on local and mounted file systems."""
        if self._fs.type_name != "local":
            raise OSError(
                f"a {self._fs.type_name} store sets modification times itself"
            )
        path = self._path(key)
        os.utime(
            path,
            ns=(mtime_micros * 1000, mtime_micros * 1000),
            follow_symlinks=not _is_pool_link(path),
        )

    def _create_directory(self, directory: str) -> None:
        if self._has_directories and directory not in self._known_directories:
            self._fs.create_dir(directory)
            self._known_directories.add(directory)

    def _publish(
        self, key: str, write_fn: Callable[[str], None], may_break_off: bool = False
    ) -> None:
        """Write a file to a temporary path, then move it into place.

        Object stores expose only completed uploads, but an error also completes one by closing its stream. They need
        a temporary file only if the content may fail midway; it is placed at the root, outside every release.
        """
        path = self._path(key)
        if not self._has_directories and not may_break_off:
            write_fn(path)
            return
        directory = (path if self._has_directories else self._base).rpartition("/")[0]
        self._create_directory(directory)
        temp_path = f"{directory}/{_PARTIAL}{uuid.uuid4().hex}"
        try:
            write_fn(temp_path)
            self._fs.move(temp_path, path)
        except BaseException:
            if self._fs.get_file_info(temp_path).is_file:
                self._fs.delete_file(temp_path)
            raise


class FileTreeCache(dict):
    """A per-task cache of ``FileTree`` instances by root, so that a task connects to each store only once."""

    def __missing__(self, root: str) -> FileTree:
        return self.setdefault(root, FileTree(root))


def for_each_file[T, R](
    action: Callable[[T], R], items: list[T], roots: Iterable[str]
) -> list[R]:
    """Apply ``action`` to each item, concurrently if any root is remote, and return the results in input order."""
    if all(map(_is_local, set(roots))):
        return list(map(action, items))
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as thread_pool:
        return list(thread_pool.map(action, items))
