"""Deterministic, key-based folds and holdout splits, independent of row order and file layout."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.frames import melt, with_columns
from foldwise.functions.sql import chain, literal, literal_at, quote
from foldwise.operators.stats.quantiles import histograms, narrow_brackets
from foldwise.runtime import run_in_parallel
from foldwise.sources.storage import overwrite_table

DEFAULT_SEED = 42
DEFAULT_FOLDS = 5
VALIDATION_FOLD = 1
MAX_KEYS_SORTED_PER_CUT = 1_000_000


@dataclass(frozen=True)
class Folds:
    """A split into ``count`` folds; ``sql`` computes a row's 1-based fold without a shuffle."""

    count: int
    sql: str

    @property
    def numbers(self) -> range:
        """The fold numbers."""
        return range(1, self.count + 1)

    @property
    def held_out(self) -> str:
        """The SQL predicate selecting the validation set (the first fold) of a holdout split."""
        return f"{self.sql} = {VALIDATION_FOLD}"

    def assign(self, rows: DataFrame, output: str = "fold") -> DataFrame:
        """Add a column with each row's fold number."""
        return with_columns(rows, {output: self.sql})


NO_FOLDS = Folds(1, "1")


def validate_fold_count(count: int) -> None:
    """Raise ``ValueError`` unless ``count`` is an integer of at least 2."""
    if not isinstance(count, int) or count < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {count!r}")


def _key_string_sql(key_columns: Sequence[str], *prefix: str) -> str:
    parts = [*prefix, *(f"string({quote(name)})" for name in key_columns)]
    return f"concat_ws(':', {', '.join(parts)})"


def key_hash_sql(key_columns: Sequence[str], seed: int = DEFAULT_SEED) -> str:
    """Return SQL for the first 32 bits of the MD5 of ``<seed>:<key>``, an engine-agnostic hash."""
    digest = f"md5({_key_string_sql(key_columns, literal(str(seed)))})"
    return f"bigint(conv(substr({digest}, 1, 8), 16, 10))"


def hashed_folds(
    key_columns: Sequence[str], count: int = DEFAULT_FOLDS, seed: int = DEFAULT_SEED
) -> Folds:
    """Build folds of roughly equal size. Assignments are stable as rows are added or removed."""
    validate_fold_count(count)
    return Folds(count, f"int({key_hash_sql(key_columns, seed)} % {count} + 1)")


def balanced_folds(
    rows: DataFrame,
    key_columns: Sequence[str],
    count: int = DEFAULT_FOLDS,
    seed: int = DEFAULT_SEED,
) -> Folds:
    """Build randomized folds of equal size; the first ``n mod count`` folds get one extra row.

    Folds are contiguous ranges of a seeded hash of the key. Only the boundary keys are looked up,
    so the full table is neither sorted nor shuffled. Rows with the same key go to the same fold,
    so exact sizes are guaranteed only if keys are unique.
    """
    validate_fold_count(count)
    # A seeded hash of the key, scaled to [-1, 1].
    hash_expr = f"(xxhash64({seed}L, {', '.join(map(quote, key_columns))}) / {literal(2.0**63)})"
    key_expr = _key_string_sql(key_columns)
    (hist,) = histograms(rows, [hash_expr])
    n_rows = hist.summary.n_values
    if count > n_rows:
        raise ValueError(f"{n_rows} rows cannot fill {count} folds")

    fold_size, remainder = divmod(n_rows, count)
    brackets = [
        hist.bracket(fold * fold_size + min(fold, remainder))
        for fold in range(1, count)
    ]
    brackets = narrow_brackets(
        rows, brackets, [MAX_KEYS_SORTED_PER_CUT] * len(brackets)
    )
    in_range = [
        f"{hash_expr} BETWEEN {literal(b.cell.low)} AND {literal(b.cell.high)}"
        for b in brackets
    ]
    candidate_exprs = [f"IF({predicate}, {hash_expr}, NULL)" for predicate in in_range]
    offset = literal_at((bracket.offset for bracket in brackets), "place")
    boundaries = (
        melt(rows.filter(chain("OR", in_range)), candidate_exprs, f"{key_expr} AS key")
        .filter("value IS NOT NULL")
        .groupBy("place", "value", "key")
        .count()
        .selectExpr(
            "*", "sum(count) OVER (PARTITION BY place ORDER BY value, key) AS reached"
        )
        .filter(f"{offset} >= reached - count AND {offset} < reached")
        .collect()
    )
    boundary_indicators = [
        f"int({hash_expr} > {literal(boundary.value)}"
        f" OR {hash_expr} = {literal(boundary.value)} AND {key_expr} >= {literal(boundary.key)})"
        for boundary in sorted(boundaries)
    ]
    return Folds(count, chain("+", ["1", *boundary_indicators]))


def write_holdout(
    rows: DataFrame, folds: Folds, output_dir: str
) -> dict[str, DataFrame]:
    """Write the ``train`` and ``validation`` splits to separate directories and read them back."""
    spark = rows.sparkSession
    split_filters = {"train": f"NOT ({folds.held_out})", "validation": folds.held_out}

    def write_split(name: str) -> DataFrame:
        path = f"{output_dir}/{name}"
        overwrite_table(rows.filter(split_filters[name]), path)
        return spark.read.schema(rows.schema).parquet(path)

    split_dfs = run_in_parallel(
        spark, [lambda: write_split("train"), lambda: write_split("validation")]
    )
    return dict(zip(split_filters, split_dfs))
