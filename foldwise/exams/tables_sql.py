"""Pieces shared by the ``*_sql`` modules, which state query results in plain DuckDB SQL.

The statements say what each query returns in the most direct way, with no regard for scale. The
tests run them over the same tables and compare.
"""

from collections.abc import Iterable

FOLD_HASH = "('0x' || md5('42:' || id)[:8])::BIGINT"


def known(column: str) -> str:
    """A column as a double with NaN as NULL."""
    return f"(CASE WHEN NOT isnan({column}::DOUBLE) THEN {column}::DOUBLE END)"


def most_frequent(value: str, table: str = "exam_train") -> str:
    """The commonest non-NULL value, the smallest on a tie."""
    return (
        f"(SELECT v FROM (SELECT {value} AS v FROM {table}) WHERE v IS NOT NULL"
        " GROUP BY v ORDER BY count(*) DESC, v LIMIT 1)"
    )


def comma_join(items: Iterable[str]) -> str:
    """Items separated by commas."""
    return ", ".join(items)


def union_all(selects: Iterable[str]) -> str:
    """The rows of all statements."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)
