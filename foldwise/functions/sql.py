"""Spark SQL helpers for safe identifier quoting, literals and null handling."""

import math
import re
from collections.abc import Iterable, Sequence
from numbers import Integral, Real

from pyspark.sql.types import StructField

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _.,:/#<>+-]*")


def quote(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | bool | None) -> str:
    """Build a SQL literal. Floats keep full precision; strings never rely on parser escaping."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return str(int(value))
    if isinstance(value, Real):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"double('{float(value)}')"
        )
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"string(X'{value.encode().hex()}')"


def literals(values: Iterable) -> str:
    """Build a comma-separated list of literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(expressions)})"


def literal_at(values: Iterable, index: str) -> str:
    """Look up the literal at a zero-based ``index``, or NULL if the index is out of range."""
    return f"get(array({literals(values)}), {index})"


def chain(operator: str, terms: Sequence[str]) -> str:
    """Combine terms with an associative operator, as a balanced tree to limit expression depth."""
    if len(terms) == 1:
        return f"({terms[0]})"
    middle = len(terms) // 2
    return f"({chain(operator, terms[:middle])} {operator} {chain(operator, terms[middle:])})"


def number(name: str, data_type: str | None = None) -> str:
    """Cast a column to double and replace NaN with NULL. Known integer types skip the NaN check."""
    value = f"double({quote(name)})"
    return value if data_type in INTEGER_TYPES else f"nanvl({value}, NULL)"


def nan_to_null(name: str, data_type: str) -> str:
    """Replace NaN with NULL, preserving the column's data type."""
    if data_type in ("float", "double"):
        return f"nanvl({quote(name)}, CAST(NULL AS {data_type}))"
    return quote(name)


def field_nan_to_null(field: StructField) -> str:
    """Apply :func:`nan_to_null` to a schema field."""
    return nan_to_null(field.name, field.dataType.simpleString())


def round_to_significant_bits(value: str, bits: int) -> str:
    """Round a double to ``bits`` significant bits using Veltkamp splitting (Dekker 1971).

    The rounding is monotonically non-decreasing, so it assigns values to ordered bins without
    knowing their range. Magnitudes outside 2^-16 to 2^48 fall into the edge bins, which limits
    the number of bins to about ``64 * 2^bits``.
    """
    max_abs = literal(2.0**48)
    min_abs = literal(2.0**-16)
    clamped = f"(greatest(least({value}, {max_abs}), -{max_abs}) + signum({value}) * {min_abs})"
    scaled = f"({clamped} * {literal(2.0 ** (53 - bits) + 1)})"
    return f"({scaled} - ({scaled} - {clamped}))"
