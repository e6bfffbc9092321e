"""Path utilities for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_FOLDER_BATCH_SIZE = 10_000


def as_reader_path(uri: str) -> str:
    """Decode a URI and escape its glob characters so that Spark readers match only that file."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", unquote(uri))


class ListedFile(NamedTuple):
    """A file listing entry. ``uri`` has the same format as Spark's ``_metadata.file_path`` column."""

    uri: str
    names: tuple[str, ...]
    size_bytes: int
    modified_ms: int


class Location:
    """A file or folder. Like Spark's streaming checkpoints, it requires a file system with atomic renames."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        fs, path = self.resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def _mounted_path(self) -> Path | None:
        """Return the OS path, or None if this location is not on a local or mounted file system."""
        fs, path = self.resolve()
        uri = fs.makeQualified(path).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        fs, path = self.resolve()
        return fs.exists(path)

    def make_folder(self) -> None:
        fs, path = self.resolve()
        fs.mkdirs(path)

    def _from_each(self, objects, class_name: str, getter: str):
        """Call a Hadoop class's getter on each element of a Java list or array and return a Java list of results."""
        invoke = self.spark._jvm.java.lang.invoke
        commons = self.spark._jvm.org.apache.commons.collections4
        method = self._hadoop(class_name)._java_lang_class.getMethod(getter, None)
        handle = invoke.MethodHandles.publicLookup().unreflect(method)
        transformer = invoke.MethodHandleProxies.asInterfaceInstance(
            commons.Transformer._java_lang_class, handle
        )
        return commons.CollectionUtils.collect(
            commons.IteratorUtils.getIterator(objects), transformer
        )

    def _entries(self, folders: list[str]) -> Iterator[tuple[str, str, bool, int, int]]:
        """Return (path, URI, is folder, size, modification time) for each direct child of the given folders.

        A Py4J call costs more than listing a file, so each property is fetched for all entries as one JSON string.
        """
        jvm, (fs, _) = self.spark._jvm, self.resolve()
        mapper = jvm.com.fasterxml.jackson.databind.ObjectMapper()

        def to_hadoop_paths(path_strings: list[str]):
            array = jvm.java.util.regex.Pattern.compile("\0").split(
                "\0".join(path_strings)
            )
            return jvm.org.apache.hadoop.util.StringUtils.stringToPath(array)

        def fetch_values(objects, class_name: str, getter: str) -> list:
            return json.loads(
                mapper.writeValueAsString(self._from_each(objects, class_name, getter))
            )

        statuses = fs.listStatus(to_hadoop_paths(folders))
        paths = fetch_values(
            self._from_each(statuses, "FileStatus", "getPath"), "Path", "toString"
        )
        uris = fetch_values(to_hadoop_paths(paths), "Path", "toUri") if paths else []
        attrs = [
            fetch_values(statuses, "FileStatus", getter)
            for getter in ("isDirectory", "getLen", "getModificationTime")
        ]
        return zip(paths, uris, *attrs)

    def walk(self) -> Iterator[ListedFile]:
        """List files recursively, including those Spark treats as hidden. ``names`` holds the relative path parts."""
        folders, depth = [self.path], 0
        while folders:
            level, folders, depth = folders, [], depth + 1
            for start in range(0, len(level), _FOLDER_BATCH_SIZE):
                for path, uri, is_folder, size, modified_ms in self._entries(
                    level[start : start + _FOLDER_BATCH_SIZE]
                ):
                    if is_folder:
                        folders.append(path)
                    else:
                        yield ListedFile(
                            uri, tuple(path.split("/")[-depth:]), size, modified_ms
                        )

    def size_bytes(self) -> int:
        fs, path = self.resolve()
        return fs.getContentSummary(path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in a Parquet file, or 1 for any other format."""
        if not self.path.endswith(".parquet"):
            return 1
        fs, path = self.resolve()
        reader = getattr(
            self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open(fs.getConf(), path)
        with closing(reader):
            return reader.getRowGroups().size()

    def rename(self, target: "Location") -> bool:
        """Rename this file or non-empty folder. Return False and change nothing if the target already exists."""
        try:
            # On a mounted file system, Hadoop falls back to copying into the target if another writer created it first.
            if (local_path := self._mounted_path()) and local_path.is_dir():
                local_path.rename(target._mounted_path())
            else:
                self._rename_in_hadoop(target)
        except (OSError, Py4JJavaError):
            if not target.exists():
                raise
            return False
        return True

    def _rename_in_hadoop(self, target: "Location") -> None:
        fs, path = self.resolve()
        context = self._hadoop("FileContext").getFileContext(fs.getUri(), fs.getConf())
        no_overwrite = self.spark.sparkContext._gateway.new_array(
            self._hadoop("Options$Rename"), 0
        )
        context.rename(
            fs.makeQualified(path), fs.makeQualified(target.resolve()[1]), no_overwrite
        )

    def read_json(self) -> dict:
        fs, path = self.resolve()
        with closing(fs.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write_json(self, value: dict) -> None:
        fs, path = self.resolve()
        with closing(fs.create(path)) as stream:
            stream.write(json.dumps(value).encode())

    def settle_json(self, value: dict) -> dict:
        """Atomically write a small JSON record if none exists, and return the stored record."""
        if not self.exists():
            temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
            temp_file.write_json(value)
            temp_file.rename(self)
        return self.read_json()
