"""Validation of the markers (special tokens) that delimit the parts of a training text."""

from collections.abc import Sequence
from itertools import product


def validate_markers(markers: Sequence[str]) -> None:
    """Raise ``ValueError`` if a marker is empty or can overlap itself or another marker.

    This guarantees that placing marker-free text between markers creates no spurious marker at the boundaries.
    """
    if not all(markers):
        raise ValueError("a marker must not be empty")
    for (index, marker), (other_index, other) in product(enumerate(markers), repeat=2):
        for start in range(index == other_index, len(marker)):
            if other.startswith(marker[start:]) or marker.startswith(other, start):
                raise ValueError(f"the markers {marker!r} and {other!r} can overlap")
