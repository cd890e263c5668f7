"""Strict parsing of numeric strings.

These helpers take and return SQL expression strings. They are applied to dozens of columns at a time,
and ``selectExpr`` builds the whole projection in a single JVM call. The expressions are deliberately
short because the JVM does not JIT-compile generated methods larger than 8,000 bytes.
"""

# Spark's cast also accepts NaN, hexadecimal, type suffixes (1d) and control characters as padding.
# This pattern rejects those, and the cast validates the rest of the syntax.
_NUMBER_CANDIDATE_PATTERN = (
    r"r'\A(?:[0-9.eE+\- \t]++|[ \t]*[+-]?(?i:inf|infinity)[ \t]*)\z'"
)


def parse_number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a double, or null if invalid. Infinite or overflowing values give infinity."""
    return f"IF({expr} RLIKE {_NUMBER_CANDIDATE_PATTERN}, try_cast({expr} AS DOUBLE), NULL)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces infinite and NaN values of the double ``expr`` with null.

    ``x % inf`` is ``x`` for finite values and NaN otherwise, so ``expr`` is evaluated only once.
    """
    return f"nanvl(({expr}) % double('inf'), NULL)"
