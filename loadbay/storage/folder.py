"""Executor-side access to a folder through PyArrow."""

import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import batched
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

from loadbay.storage import access, s3_listing
from loadbay.storage.paths import resolve_mounts


@dataclass(frozen=True)
class Folder:
    """A folder handle created on the driver by :meth:`of` and serialized with tasks, like the Hadoop configuration."""

    uri: str
    options: Mapping[str, Any] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Folder":
        """Create a handle, resolving relative paths, the default filesystem and mount tables as the session does."""
        scheme, authority, _ = access.split_uri(path)
        is_object_store = authority and scheme in (
            "gs",
            *access.S3_SCHEMES,
            *access.AZURE_SCHEMES,
        )
        uri = path if is_object_store else resolve_mounts(spark, path)
        return cls(uri, access.get_storage_options(spark, uri))

    @cached_property
    def _store(self) -> tuple[FileSystem, str]:
        return access.open_filesystem(self.uri, self.options)

    @property
    def filesystem(self) -> FileSystem:
        return self._store[0]

    def path(self, name: str) -> str:
        return f"{self._store[1].rstrip('/')}/{name}"

    def open(self, name: str) -> pa.NativeFile:
        return self.filesystem.open_input_file(self.path(name))

    def write(self, name: str, chunks: Iterable[bytes]) -> int:
        """Write a file in place and return its size. Output visible to readers must be staged first."""
        with self.filesystem.open_output_stream(
            self.path(name), compression=None
        ) as stream:
            return sum(stream.write(chunk) for chunk in chunks)

    def describe(self, names: Iterable[str]) -> list[FileInfo]:
        return self.filesystem.get_file_info(list(map(self.path, names)))

    @property
    def lists_in_order(self) -> bool:
        return self.filesystem.type_name == "s3" and s3_listing.supports_pagination(
            self.options
        )

    def pages(
        self,
        name: str,
        page_size: int = 1000,
        start_after: str | None = None,
        end_at: str | None = None,
    ) -> Iterator[Sequence[FileInfo]]:
        """List the folder ``name`` in pages of at most ``page_size`` entries.

        If :attr:`lists_in_order` is true, names can be limited to the range (``start_after``, ``end_at``].
        Local listings omit sizes and modification times; :meth:`describe` fetches them with one call per file.
        Both of these listings are lazy, while other filesystems list the whole folder before it is paginated.
        """
        path = self.path(name)
        if self.lists_in_order:
            yield from s3_listing.list_pages(
                path,
                self.filesystem.region,
                self.options,
                page_size,
                start_after or "",
                end_at,
            )
        elif self.filesystem.type_name == "local":
            with os.scandir(path) as entries:
                for page in batched(entries, page_size):
                    yield [
                        FileInfo(
                            e.path, FileType.Directory if e.is_dir() else FileType.File
                        )
                        for e in page
                    ]
        else:
            yield from batched(
                self.filesystem.get_file_info(FileSelector(path)), page_size
            )
