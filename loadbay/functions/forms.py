"""Regular expressions that validate string values for each data type.

They are stricter than Spark's casts, which also accept ``1e5``, ``yes`` or ``2024-1``. Each also
enforces its type's range, so validating a field needs no cast: a failed cast throws an exception
inside Spark, and that overhead would dominate the processing time of a dirty file.
"""

import re
import sys


def _digits_up_to_pattern(limit: int) -> str:
    """Build a regex for numbers up to ``limit`` that have the same number of digits."""
    digits = str(limit)
    below_limit_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return f"(?=[0-9]{{{len(digits)}}})(?:{'|'.join([*below_limit_patterns, digits])})"


def _integer_pattern(bits: int) -> str:
    max_value = 2 ** (bits - 1) - 1
    fewer_digits_pattern = f"[0-9]{{1,{len(str(max_value)) - 1}}}+"
    return f"[+-]?0*(?:{fewer_digits_pattern}|{_digits_up_to_pattern(max_value)})|-0*{max_value + 1}"


def _whole_number_pattern(max_digits: int) -> str:
    return f"[+-]?0*[0-9]{{1,{max_digits}}}+"


_FRACTION = r"(?:\.[0-9]++)?"
_MAX_DOUBLE_DIGITS = (
    _digits_up_to_pattern(int(sys.float_info.max) // 10**292) + "[0-9]{292}"
)

_NON_LEAP_MONTH_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = f"(?:[0-9]{{2}}{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)-02-29"
_DATE = f"(?:(?!0000)[0-9]{{4}}-(?:{_NON_LEAP_MONTH_DAY})|{_LEAP_DAY})"

# Patterns for the non-string Spark types that a header can declare, most common first.
TYPE_PATTERNS = {
    "int": _integer_pattern(32),
    "decimal(38,18)": r"(?![+-]?0*9{20}\.9{18}[5-9])"
    + _whole_number_pattern(20)
    + _FRACTION,
    "boolean": "(?i:true|false)",
    "date": _DATE,
    "double": f"(?:{_whole_number_pattern(308)}|[+-]?0*{_MAX_DOUBLE_DIGITS}){_FRACTION}",
    "timestamp_ntz": _DATE + " (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    "bigint": _integer_pattern(64),
}

# Cheap prefilter: accepts every string that matches a pattern above and rejects most others.
TYPED_CANDIDATE_PATTERN = r"\A *+(?:[0-9+-][0-9 :.-]*+|(?i:true|false) *+)\z"


def get_validation_pattern(spark_type: str, allowed_literal: str | None = None) -> str:
    """Return a regex that matches valid values of a type, allowing leading and trailing spaces.

    ``spark_type`` is a key of ``TYPE_PATTERNS`` or a decimal type with scale 0.
    """
    decimal_match = re.fullmatch(r"decimal\((\d+),0\)", spark_type)
    pattern = (
        _whole_number_pattern(int(decimal_match[1]))
        if decimal_match
        else TYPE_PATTERNS[spark_type]
    )
    literal_alternative = f"|{re.escape(allowed_literal)}" if allowed_literal else ""
    return rf"\A(?: *+(?:{pattern}) *+{literal_alternative})\z"
