"""Regex splitting that classifies every character the same way as tiktoken.

tiktoken and the ``regex`` module ship tables from different Unicode versions, so they
disagree on whether a few thousand recently added characters are letters or numbers.
"""

import sys
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_UNICODE_PROPERTY_PATTERN = r"\\[pP]\{\w+\}"


@dataclass(frozen=True)
class RegexSplitter:
    """Splits text with ``pattern``, using tiktoken's Unicode character classes.

    ``pinned`` is ``pattern`` with its classes corrected to match tiktoken. It is slower, so it is only
    used for texts containing ``disputed`` characters, which the two libraries classify differently.
    """

    pattern: str
    pinned: str
    disputed: str

    def split(self, texts: pa.Array) -> list[list[str]]:
        default_regex = regex.compile(self.pattern)
        pinned_regex = regex.compile(self.pinned, regex.VERSION1)
        disputed_mask = (
            pc.match_substring_regex(texts, f"[{self.disputed}]").to_pylist()
            if self.disputed
            else [0] * len(texts)
        )
        return [
            (pinned_regex if has_disputed else default_regex).findall(text)
            for text, has_disputed in zip(texts.to_pylist(), disputed_mask)
        ]


@cache
def splitter_for(pattern: str) -> RegexSplitter:
    """Build a splitter by comparing what each Unicode class in ``pattern`` matches in tiktoken and ``regex``."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, sys.maxunicode + 1)]
    )
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([b]): b for b in range(256)}

    def find_mismatches(unicode_class: str) -> set[int]:
        # A tiktoken encoding drops any text that its pattern doesn't match.
        probe = tiktoken.Encoding(
            "probe",
            pat_str=unicode_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_chars = bytes(probe.encode_ordinary(all_chars)).decode()
        return set(
            map(ord, set(tiktoken_chars) ^ set(regex.findall(unicode_class, all_chars)))
        )

    def patch_class(match: regex.Match) -> str:
        return (
            f"[{match[0]}~~[{_format_char_ranges(mismatches[match[0]])}]]"
            if mismatches[match[0]]
            else match[0]
        )

    mismatches = {
        name: find_mismatches(name)
        for name in set(regex.findall(_UNICODE_PROPERTY_PATTERN, pattern))
    }
    return RegexSplitter(
        pattern,
        regex.sub(_UNICODE_PROPERTY_PATTERN, patch_class, pattern),
        _format_char_ranges(set().union(*mismatches.values())),
    )


def _format_char_ranges(code_points: set[int]) -> str:
    runs = (
        [code_point for _, code_point in run]
        for _, run in groupby(
            enumerate(sorted(code_points)), lambda pair: pair[1] - pair[0]
        )
    )
    return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
