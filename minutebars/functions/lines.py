"""Expressions for parsing the lines of raw bar files.

A line is blank if it is empty or contains only spaces. Other lines are split on every delimiter,
with no quoting, trimming, comments or header. The first nine fields form a bar; missing or empty
fields are null. A number consists of an optional sign, digits with at most one decimal point and an
optional exponent, and may be padded with spaces. Anything else, including ``NaN``, ``Infinity`` and
values that overflow, is invalid and parses to null.

The expressions are SQL strings so that DataFrames and catalog views share one definition.
"""

import re
from collections.abc import Sequence
from itertools import chain, repeat

from minutebars.schemas import BAR_COLUMNS, BAR_KEY, NUMERIC_COLUMNS

_MAX_SAFE_DIGITS = 300
_PLAIN_NUMBER_PATTERN = rf"\A[\d.]{{0,{_MAX_SAFE_DIGITS}}}+\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?+\d++ *+\z"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_blank(line: str) -> str:
    """Return a SQL predicate that checks whether a line is empty or contains only spaces."""
    return f"(ltrim({line}) = '')"


def split_fields(line: str, sep: str = ",") -> str:
    """Return a SQL expression that splits a line into an array of fields."""
    return f"split({line}, {to_sql_literal(re.escape(sep))})"


def is_number(field: str) -> str:
    """Return a SQL predicate that checks whether a field is a valid, finite number."""
    # Overflow requires an exponent or hundreds of digits, so other fields can skip the cast.
    has_exponent = f"contains({field}, 'e') OR contains({field}, 'E')"
    cannot_overflow = (
        f"octet_length({field}) <= {_MAX_SAFE_DIGITS} AND NOT ({has_exponent})"
    )
    is_finite = f"abs(try_cast({field} AS double)) < double('inf')"
    return (
        f"({field} RLIKE r'{_NUMBER_PATTERN}' AND ({cannot_overflow} OR {is_finite}))"
    )


def is_integer(field: str) -> str:
    """Return a SQL predicate that checks whether a valid number has no decimal point or exponent."""
    return f"({field} RLIKE r'{_INTEGER_PATTERN}')"


def parse_bar_fields(fields: Sequence[str]) -> list[str]:
    """Return SQL expressions that parse positional string fields into the nine typed bar columns.

    Missing fields are null.
    """
    field_by_name = dict(
        zip(BAR_COLUMNS, chain(fields, repeat("CAST(NULL AS string)")))
    )
    # Fast path: numeric fields almost always contain only digits and decimal points, so the cast is
    # strict enough. Spark reuses this single regex match across the columns, avoiding five others.
    all_plain_numbers = f"concat_ws('', {', '.join(map(field_by_name.get, NUMERIC_COLUMNS))}) RLIKE r'{_PLAIN_NUMBER_PATTERN}'"
    return [f"nullif({field_by_name[name]}, '') AS {name}" for name in BAR_KEY] + [
        f"IF({all_plain_numbers} OR {is_number(field_by_name[name])}, try_cast({field_by_name[name]} AS double), NULL)"
        f" AS {name}"
        for name in NUMERIC_COLUMNS
    ]


def parse_bar_array(array_expr: str) -> list[str]:
    """Return SQL expressions that parse an array of fields into the nine bar columns."""
    return parse_bar_fields(
        [f"get({array_expr}, {index})" for index in range(len(BAR_COLUMNS))]
    )
