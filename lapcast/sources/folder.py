"""Directory access for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import closing

import pyarrow as pa
from py4j.java_gateway import JavaObject, JVMView
from pyspark.sql import SparkSession

_FOLDERS_PER_CALL = 1000
# Safe as a delimiter because no file system allows NUL in a file name.
_SEPARATOR = "\0\0"
_MILLISECONDS = pa.timestamp("ms", "UTC")


def escape_glob(text: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", text)


class _FileStatusReader:
    """Reads Hadoop ``FileStatus`` fields in bulk. One Py4J call per entry would take longer than the listing itself."""

    def __init__(self, jvm: JVMView):
        self._join = getattr(jvm, "org.apache.commons.lang3.StringUtils").join
        self._lists, self._iterators, self._tests, self._getters = (
            getattr(jvm, f"org.apache.commons.collections4.{kind}Utils")
            for kind in ("Collection", "Iterator", "Predicate", "Transformer")
        )

    def within(
        self, file_system: JavaObject, folders: JavaObject
    ) -> tuple[JavaObject, JavaObject]:
        """Return the files and the subfolders directly under ``folders``."""
        status_array = file_system.listStatus(
            self._iterators.toArray(folders.iterator(), folders[0].getClass())
        )
        statuses = self._iterators.toList(self._iterators.getIterator(status_array))
        is_folder = self._tests.invokerPredicate("isDirectory")
        return self._lists.selectRejected(statuses, is_folder), self._lists.select(
            statuses, is_folder
        )

    def values(self, statuses: JavaObject, getter: str) -> JavaObject:
        return self._lists.collect(statuses, self._getters.invokerTransformer(getter))

    def texts(self, statuses: JavaObject, getter: str) -> list[str]:
        return self._join(self.values(statuses, getter), _SEPARATOR).split(_SEPARATOR)

    def numbers(self, statuses: JavaObject, getter: str) -> pa.Array:
        return pa.array(self.texts(statuses, getter)).cast(pa.int64())


class Folder:
    """File operations on paths relative to ``root``, which does not have to exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self._java = spark._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(root).getFileSystem(self._settings)
        if self._files.getUri().getScheme() == "file":
            # Use the raw file system: LocalFileSystem writes a checksum file next to each file and hides existing ones.
            self._files = self._files.getRawFileSystem()
        self.root = (
            self._files.makeQualified(self._hadoop_path(root)).toString().rstrip("/")
        )

    @property
    def mount(self) -> str | None:
        """The root as a local path that Python tasks can access, or ``None`` if it is not on a mounted file system."""
        return (
            self._path("").toUri().getPath() if self.root.startswith("file:") else None
        )

    def _path(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.root}/{relative_path}")

    def exists(self, path: str = "") -> bool:
        return self._files.exists(self._path(path))

    def read(self, path: str) -> bytes:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        with closing(self._files.create(self._path(path))) as stream:
            stream.write(bytearray(content))

    def copy(self, path: str, target: "Folder", target_path: str) -> None:
        copy = self._java.org.apache.hadoop.fs.FileUtil.copy
        copy(
            self._files,
            self._path(path),
            target._files,
            target._path(target_path),
            False,
            self._settings,
        )

    def publish(self, staged_path: str, path: str) -> None:
        """Move a staged file to its final path, overwriting any existing file."""
        target = self._path(path)
        if self._files.isDirectory(target):
            raise IsADirectoryError(f"{self.root}/{path}")
        self._files.mkdirs(target.getParent())
        # Fall back to a copy, since some file systems won't rename onto an existing file.
        if not self._files.rename(self._path(staged_path), target):
            self.copy(staged_path, self, path)

    def discard(self, subfolder: str) -> None:
        """Recursively delete a subfolder. Callers must only pass a randomly named one that they just created."""
        self._files.delete(self._path(subfolder), True)

    def walk(self, prefix: str = "") -> Iterator[pa.Table]:
        """Recursively list the files under ``prefix``, yielding batches of ``path``, ``size_bytes``, ``modified_at``.

        Unlike Spark's file listing, this includes empty files and names that start with ``_`` or ``.``.
        """
        if not self.exists(prefix):
            return
        array_list = getattr(self._java, "java.util.ArrayList")
        reader = _FileStatusReader(self._java)
        pending = array_list([self._path(prefix)])
        while pending_count := len(pending):
            batch_start = max(pending_count - _FOLDERS_PER_CALL, 0)
            files, folders = reader.within(
                self._files, array_list(pending.subList(batch_start, pending_count))
            )
            pending = array_list(pending.subList(0, batch_start))
            pending.addAll(reader.values(folders, "getPath"))
            if files:
                sizes, mtimes = (
                    reader.numbers(files, getter)
                    for getter in ("getLen", "getModificationTime")
                )
                paths = [
                    path[len(self.root) + 1 :]
                    for path in reader.texts(files, "getPath")
                ]
                yield pa.table(
                    {
                        "path": paths,
                        "size_bytes": sizes,
                        "modified_at": mtimes.cast(_MILLISECONDS),
                    }
                )

    def data_files(self, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Yield the path and size of each Spark output file (``part-*``) under ``prefix``."""
        for batch in self.walk(prefix):
            file_sizes = zip(
                batch["path"].to_pylist(), batch["size_bytes"].to_pylist(), strict=True
            )
            yield from (
                (path, size)
                for path, size in file_sizes
                if path.rpartition("/")[2].startswith("part-")
            )
