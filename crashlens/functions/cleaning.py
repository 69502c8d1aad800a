"""SQL expressions that convert raw values to labels, categories and numbers."""

from __future__ import annotations

from crashlens.accidents import LIGHT_CODE, SEVERITY

MISSING = "__MISSING__"


def nan_to_null(number: str) -> str:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return f"nanvl({number}, NULL)"


def finite(number: str) -> str:
    """Cast to double, replacing NaN and infinite values with null."""
    return f"if(abs(double({number})) < double('inf'), double({number}), NULL)"


def category(code: str) -> str:
    """Cast a code to string, treating null as its own category."""
    return f"coalesce(string({code}), '{MISSING}')"


def is_labelled(severity: str = SEVERITY) -> str:
    return f"({severity} IS NOT NULL AND NOT isnan({severity}))"


def is_serious(severity: str = SEVERITY) -> str:
    """Check whether the severity, truncated to an integer, is below ``LIGHT_CODE``."""
    return f"({severity} < {LIGHT_CODE})"


def label(severity: str = SEVERITY) -> str:
    """Derive the binary label: 1 for serious, 0 otherwise, null if the severity is missing."""
    return f"if({is_labelled(severity)}, int({is_serious(severity)}), NULL)"


def utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    micros_per_day = 86_400_000_000
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {micros_per_day})) div {micros_per_day}))"
