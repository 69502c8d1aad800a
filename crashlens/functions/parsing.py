"""Strict SQL expressions for parsing numbers and CSV records. Invalid input yields null, not an error."""

from __future__ import annotations

from collections.abc import Sequence

from crashlens.functions.literals import literal

# Tokens that represent a missing value in published CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

_INTEGER_PATTERN = literal(r"\A *[+-]?\d+ *\z")
_SIMPLE_WHOLE_NUMBER_PATTERN = literal(r"\A[+-]?\d++(?:\.0*+)?\z")
_DECIMAL_PATTERN = literal(
    r"\A *[+-]?(?=\.?\d)(\d*+)(?:\.(\d*+))?(?:[eE]([+-]?\d++))? *\z"
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = literal(rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z")
_OPEN_RECORD_PATTERN = literal(rf'\A(?:{_CELL_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')
_NEXT_CELL_PATTERN = literal(rf"\G,({_CELL_PATTERN})")


def is_bigint(text: str) -> str:
    """Check whether the text is a 64-bit integer, with optional sign and padding."""
    return (
        f"({text} RLIKE {_INTEGER_PATTERN} AND try_cast({text} AS bigint) IS NOT NULL)"
    )


def is_decimal(text: str) -> str:
    """Check whether the text is a number with optional sign, fraction, exponent and padding."""
    return f"({text} RLIKE {_DECIMAL_PATTERN})"


def parse_double(text: str) -> str:
    """Parse a decimal number as a double. Unlike a cast, this rejects ``NaN``, ``1d`` and hexadecimal."""
    return f"if({is_decimal(text)}, double({text}), NULL)"


def parse_whole_number(text: str) -> str:
    """Parse an integer-valued decimal number, such as ``03``, ``3.0`` or ``3e2``, as a bigint.

    The check inspects the digits, so floating-point rounding cannot hide a small fractional part.
    """
    integer_part, fraction, exponent = (
        f"regexp_extract({text}, {_DECIMAL_PATTERN}, {group})" for group in (1, 2, 3)
    )
    n_significant_digits = (
        f"length(trim(TRAILING '0' FROM concat({integer_part}, {fraction})))"
    )
    n_integer_digits = (
        f"length({integer_part}) + coalesce(double(nullif({exponent}, '')), 0)"
    )
    return f"""CASE
        WHEN {text} RLIKE {_SIMPLE_WHOLE_NUMBER_PATTERN} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        WHEN {text} IS NULL OR NOT {is_decimal(text)} THEN NULL
        WHEN {n_significant_digits} = 0 THEN 0
        WHEN {n_significant_digits} <= {n_integer_digits} AND abs(double({text})) < 1e19
            THEN try_cast(try_cast({text} AS decimal(38, 0)) AS bigint)
    END"""


def try_cast_integer(number: str, sql_type: str) -> str:
    """Cast a bigint to ``int`` or ``bigint``, returning null on overflow."""
    if sql_type == "bigint":
        return number
    return f"if({number} >= {-(2**31)} AND {number} < {2**31}, int({number}), NULL)"


def null_if_token(cell: str, tokens: Sequence[str] = NULL_TOKENS) -> str:
    return f"if({cell} IN ({', '.join(map(literal, tokens))}), NULL, {cell})"


def opens_quotes(line: str) -> str:
    """Check whether a physical line starts a well-formed record and ends inside a quoted cell."""
    return f"""(contains({line}, '"') AND {line} RLIKE {_OPEN_RECORD_PATTERN})"""


def stays_in_quotes(line: str) -> str:
    """Check whether a physical line starting inside a quoted cell is well formed and ends inside one."""
    return f"""(NOT contains({line}, '"') OR concat('"', {line}) RLIKE {_OPEN_RECORD_PATTERN})"""


def closes_quotes(line: str) -> str:
    """Check whether a physical line starting inside a quoted cell completes a well-formed record."""
    return (
        f"""(contains({line}, '"') AND concat('"', {line}) RLIKE {_RECORD_PATTERN})"""
    )


def parse_csv_cells(line: str) -> str:
    """Split a CSV record into unquoted cells, returning null on an unclosed or misplaced quote.

    ``from_csv`` needs the column count up front and silently repairs broken quoting, so it cannot
    detect malformed records.
    """
    unquoted = """replace(substring(cell, 2, length(cell) - 2), '""', '"')"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {_RECORD_PATTERN} THEN transform(
            regexp_extract_all(concat(',', {line}), {_NEXT_CELL_PATTERN}, 1),
            cell -> if(startswith(cell, '"'), {unquoted}, cell))
    END"""
