"""Table versions and their retention.

Every write gets its own directory, named with a version ID that sorts chronologically. Jobs never delete
table data: :func:`expired` lists the versions that are no longer needed, for storage-level cleanup.
"""

import re
import time
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

VERSION_ID_PATTERN = r"[0-9]{20}-[0-9a-f]{8}"


class Version(NamedTuple):
    """A table version. ``retired_at`` is None for the current version and the start time for an incomplete write."""

    location: str
    retired_at: datetime | None
    is_complete: bool = True


def new_version_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def marked_at(path: str) -> datetime | None:
    """Parse the timestamp from a path's version ID suffix. Return None for unmanaged paths, which have no such suffix."""
    match = re.search(rf"{VERSION_ID_PATTERN}\Z", path)
    return match and datetime.fromtimestamp(int(match[0][:20]) / 1e9, UTC)


def expired(versions: Iterable[Version], retention: timedelta) -> list[Version]:
    """Return the versions retired at least ``retention`` ago. ``retention`` must exceed the longest query or load."""
    cutoff = datetime.now(UTC) - retention
    return [
        version
        for version in versions
        if version.retired_at and version.retired_at <= cutoff
    ]


def previous(versions: Iterable[Version]) -> Version | None:
    """Return the most recently retired complete version, if any."""
    retired_versions = (
        version for version in versions if version.retired_at and version.is_complete
    )
    return max(retired_versions, key=lambda version: version.retired_at, default=None)
