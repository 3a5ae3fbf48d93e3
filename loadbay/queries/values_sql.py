"""DuckDB SQL fragments for parsing and validating values, shared by the queries in this package."""

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = _INTEGER_PATTERN + "([.][0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Maps each Spark type to its DuckDB type and the regex that a valid string must match.
TYPES = {
    "int": ("INTEGER", _INTEGER_PATTERN),
    "bigint": ("BIGINT", _INTEGER_PATTERN),
    "double": ("DOUBLE", _DECIMAL_PATTERN),
    "decimal(38,18)": ("DECIMAL(38,18)", _DECIMAL_PATTERN),
    "decimal(38,0)": ("DECIMAL(38,0)", _INTEGER_PATTERN),
    "decimal(21,0)": ("DECIMAL(21,0)", _INTEGER_PATTERN),
    "boolean": ("BOOLEAN", "(?i)true|false"),
    "date": ("DATE", _DATE_PATTERN),
    "timestamp_ntz": (
        "TIMESTAMP",
        _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    ),
}

ATTRIBUTE_TYPES = {
    "model": "string",
    "attrgroup": "string",
    "partnumber": "string",
    "qty": "int",
    "label": "string",
    "unitprice": "decimal(38,18)",
    "active": "boolean",
    "validfrom": "date",
    "replacedby": "string",
    "weight": "double",
    "updatedat": "timestamp_ntz",
    "rulestring": "string",
}


def parse_sql(expr: str, spark_type: str) -> str:
    """Build SQL that casts the string expression ``expr`` to ``spark_type``, or yields NULL if it is invalid."""
    if spark_type == "string":
        return expr
    sql_type, pattern = TYPES[spark_type]
    trimmed = f"trim({expr}, ' ')"
    cast_expr = f"TRY_CAST({trimmed} AS {sql_type})"
    range_checks = {
        "DOUBLE": f"isfinite({cast_expr})",
        "DATE": f"year({cast_expr}) > 0",
        "TIMESTAMP": f"year({cast_expr}) > 0",
    }
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND {range_checks.get(sql_type, 'true')} THEN {cast_expr} END"


def is_valid_sql(expr: str, spark_type_expr: str) -> str:
    """Build a predicate that is true if ``expr`` is NULL or valid for the type ``spark_type_expr`` evaluates to."""
    when_clauses = " ".join(
        f"WHEN '{type_name}' THEN {parse_sql(expr, type_name)} IS NOT NULL"
        for type_name in TYPES
    )
    return f"({expr} IS NULL OR CASE {spark_type_expr} {when_clauses} ELSE true END)"
