"""File operations on any storage Spark can access: HDFS, object stores or a local mount."""

import os
import re
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession


def escape_wildcards(path: str) -> str:
    """Escape glob characters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop FileSystem for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._store = self._path(path).getFileSystem(self._conf)
        fs_uri = self._store.getUri()
        self.is_mounted = fs_uri.getScheme() == "file"
        if self.is_mounted:
            # RawLocalFileSystem avoids writing .crc checksum files next to user-facing output.
            self._store = self._hadoop.fs.RawLocalFileSystem()
            self._store.initialize(fs_uri, self._conf)

    def uri(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._store.makeQualified(self._path(path)).toString()

    def encoded_uri(self, path: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._store.makeQualified(self._path(path)).toUri().toString()

    def resolved(self, path: str) -> str:
        """Resolve an existing path through any mount table to its fully qualified target."""
        return self._store.resolvePath(self._path(path)).toString()

    def plain_path(self, path: str) -> str:
        """Return the absolute path, without scheme or host."""
        return self._store.makeQualified(self._path(path)).toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._store.isFile(self._path(path))

    def size(self, path: str) -> int:
        return self._store.getFileStatus(self._path(path)).getLen()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._store.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def sizes(self, folder: str) -> dict[str, int]:
        """Return the size in bytes of each entry in a folder, using a single listing."""
        entries = (
            self._store.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def read(self, path: str, length: int | None = None) -> bytes:
        """Read a small file in full, or the first ``length`` bytes of any file."""
        with closing(self._store.open(self._path(path))) as stream:
            return bytes(
                stream.readAllBytes() if length is None else stream.readNBytes(length)
            )

    def write(self, path: str, content: bytes) -> None:
        """Create a small file."""
        with closing(self._store.create(self._path(path), False)) as stream:
            stream.write(content)

    def can_splice(self, path: str) -> bool:
        return not self.is_mounted and self._store.hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def splice(self, path: str, source_paths: Sequence[str]) -> None:
        """Concatenate sibling files onto ``path`` without copying their blocks."""
        sources = self._array(
            self._path, [self._path(source) for source in source_paths]
        )
        self._store.concat(self._path(path), sources)

    def rename(self, source: str, target: str, overwrite_file: bool = False) -> None:
        """Rename a file or folder. Only files can be overwritten, and only if requested."""
        src, dst = self._path(source), self._path(target)
        if not self.exists(target):
            self._store.mkdirs(dst.getParent())
            if not self._store.rename(src, dst):
                error_type = FileExistsError if self.exists(target) else OSError
                raise error_type(f"could not rename {source} to {target}")
        elif not (overwrite_file and self.is_file(target)):
            raise FileExistsError(target)
        elif not (self.is_mounted and self._store.rename(src, dst)):
            option = getattr(self._hadoop.fs, "Options$Rename")
            context = self._hadoop.fs.FileContext.getFileContext(
                self._store.getUri(), self._conf
            )
            context.rename(src, dst, self._array(option, [option.OVERWRITE]))

    def claim(self, source: str, target: str) -> None:
        """Rename a file, raising FileExistsError if another writer created the target first.

        Local mounts use a hard link because a rename would overwrite; HDFS rejects the rename
        natively. On object stores this is a non-atomic check followed by a write.
        """
        if not self.is_mounted:
            return self.rename(source, target)
        os.link(self.plain_path(source), self.plain_path(target))
        self.remove(source)

    def remove(self, path: str, at_exit: bool = False) -> None:
        """Recursively delete a temporary path created by this run, now or on application exit."""
        target = self._path(path)
        if at_exit:
            target.getFileSystem(self._conf).deleteOnExit(target)
        else:
            self._store.delete(target, True)

    def _array(self, java_class, items: Sequence):
        array = self._gateway.new_array(java_class, len(items))
        array[:] = items
        return array
