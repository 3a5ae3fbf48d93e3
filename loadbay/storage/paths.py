"""Driver-side path operations using the Hadoop FileSystem API and the session's configuration."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_MAX_MARKER_BYTES = 4096
_ACCESS_DENIED = ("AccessDeniedException", "AccessControlException")


def get_hadoop_conf(spark: SparkSession):
    """Return the cluster's Hadoop configuration with session overrides applied, as used by Spark's readers."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(get_hadoop_conf(spark)), hadoop_path


def qualify(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves identically on every node."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_visible(spark: SparkSession, path: str) -> bool:
    """Like :func:`exists`, but return False if access is denied."""
    try:
        return exists(spark, path)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in _ACCESS_DENIED:
            raise
        return False


def file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None if there is no file at ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    return (
        filesystem.getFileStatus(hadoop_path).getLen()
        if filesystem.isFile(hadoop_path)
        else None
    )


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified URIs matching a glob pattern. Intended for small result sets."""
    filesystem, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    )


def rename(spark: SparkSession, source: str, target: str) -> None:
    filesystem, hadoop_path = _get_fs_and_path(spark, source)
    if not filesystem.rename(hadoop_path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_mounts(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path`` with ViewFs mounts resolved. The path need not exist yet."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    hadoop_path = filesystem.makeQualified(hadoop_path)
    missing_segments = []
    if hadoop_path.toUri().getScheme() != "viewfs":
        return hadoop_path.toString()
    while not filesystem.exists(hadoop_path):
        hadoop_path, missing_segments = hadoop_path.getParent(), [
            hadoop_path.getName(),
            *missing_segments,
        ]
    return "/".join([filesystem.resolvePath(hadoop_path).toString(), *missing_segments])


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if ``path`` does not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def read_marker_text(spark: SparkSession, path: str) -> str:
    """Read the text of a marker file written by :func:`note_until_done`."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(_MAX_MARKER_BYTES)).decode(errors="replace")


@contextmanager
def note_until_done(spark: SparkSession, path: str, text: str) -> Iterator[None]:
    """Write a short ``text`` to a marker file and delete it if the block succeeds. ``path`` must not exist."""
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    yield
    filesystem.delete(hadoop_path, False)


@contextmanager
def temporary_folder(
    spark: SparkSession,
    parent: str,
    prefix: str,
    is_needed: Callable[[str], bool] = lambda path: False,
) -> Iterator[str]:
    """Create a randomly named folder in ``parent`` and delete it on exit unless ``is_needed`` returns True."""
    path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
    filesystem, hadoop_path = _get_fs_and_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"could not make the folder {path}")
    try:
        yield path
    finally:
        if not is_needed(path):
            filesystem.delete(hadoop_path, True)
