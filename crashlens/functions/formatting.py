"""SQL expressions that format chart labels."""

from __future__ import annotations

from crashlens.functions.cleaning import finite

SHORT_NAME_LENGTH = 18


def format_three_decimals(number: str) -> str:
    """Format the stored value to three decimals, rounding half to even; null if not finite."""
    # As a double, 0.0005 is slightly above the midpoint, but Java's formatter treats it as a tie.
    value = f"if(abs({number}) = 0.0005d, 2 * {number}, {finite(number)})"
    return f"format_number({value}, '0.000')"


def short_name(name: str) -> str:
    """Strip the leading step number from a display name and truncate it to fit a bar label."""
    return f"substring({name}, instr({name}, ' ') + 1, {SHORT_NAME_LENGTH})"
