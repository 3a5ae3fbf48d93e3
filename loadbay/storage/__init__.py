"""Path and file utilities for any file system shared by the cluster.

Functions that take a SparkSession use the Hadoop FileSystem API. :class:`Folder` is for executor code, which
has no session: it accesses the same location through PyArrow, using the session's endpoint and credentials.
"""

from loadbay.storage.folder import Folder
from loadbay.storage.paths import (
    exists,
    file_size,
    literal_path,
    matches,
    qualify,
    rename,
    touch,
)

__all__ = [
    "Folder",
    "exists",
    "file_size",
    "literal_path",
    "matches",
    "qualify",
    "rename",
    "touch",
]
