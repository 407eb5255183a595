"""Export processed features, one named column per feature, for downstream models and tools."""

import functools
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from foldwise.frames import aggregate, melt
from foldwise.functions.sql import number
from foldwise.operators.features.fitted import FittedFeatures
from foldwise.runtime import collect_via_arrow, run_in_parallel, local_table
from foldwise.sources.storage import overwrite_table

_CASE_SENSITIVE_SETTING = "spark.sql.caseSensitive"


def write_feature_tables(
    features: FittedFeatures,
    tables: Mapping[str, DataFrame],
    id_column: str,
    label: str,
    output_dir: str,
) -> DataFrame:
    """Write each table to ``output_dir/<name>``, read it back and return per-feature statistics.

    Each output table contains the id, the features and, if present in the input, the label. The
    fitted features are saved to ``output_dir/features``. Existing output is overwritten.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_and_describe(name: str, df: DataFrame) -> list[tuple]:
        path = f"{output_dir}/{name}"
        label_columns = [label] if label in df.columns else []
        overwrite_table(features.table(df, [id_column], label_columns), path)
        return [
            (name, *stats)
            for stats in _describe_features(spark.read.parquet(path), id_column, label)
        ]

    features.save(spark, f"{output_dir}/features")
    with _case_sensitive_if_needed(spark, features.feature_names()):
        table_stats = run_in_parallel(
            spark,
            [functools.partial(write_and_describe, *entry) for entry in tables.items()],
        )
    return local_table(
        spark,
        sum(table_stats, []),
        "dataset string, feature_index int, column_name string, n_rows bigint, min_value double,"
        " max_value double, mean_abs double, label_correlation double",
    )


@contextmanager
def _case_sensitive_if_needed(spark: SparkSession, names: list[str]) -> Iterator[None]:
    """Temporarily enable case sensitivity if any column names differ only in case.

    Categories can produce such names, which Spark would otherwise treat as duplicate columns.
    """
    previous_value = spark.conf.get(_CASE_SENSITIVE_SETTING)
    if len({name.lower() for name in names}) < len(names):
        spark.conf.set(_CASE_SENSITIVE_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CASE_SENSITIVE_SETTING, previous_value)


def _describe_features(df: DataFrame, id_column: str, label: str) -> list[tuple]:
    feature_names = [name for name in df.columns if name not in (id_column, label)]
    # Alias data-derived column names to keep them out of SQL text, where Spark expands "${...}".
    aliases = {name: f"column{index}" for index, name in enumerate(df.columns)}
    label_expr = number(aliases[label]) if label in aliases else "double(NULL)"
    correlation_expr = (
        "try_divide(covar_pop(value, y), stddev_pop(value) * stddev_pop(y))"
    )
    stats_df = aggregate(
        melt(
            df.toDF(*aliases.values()),
            [aliases[name] for name in feature_names],
            f"{label_expr} AS y",
        ),
        ["place"],
        "count(*)",
        "min(value)",
        "max(value)",
        "avg(abs(value))",
        f"IF(min(value) < max(value) AND min(y) < max(y), {correlation_expr}, NULL)",
    )
    stats_by_index = {index: stats for index, *stats in collect_via_arrow(stats_df)}
    empty_stats = [0, *[None] * 4]
    return [
        (index, name, *stats_by_index.get(index, empty_stats))
        for index, name in enumerate(feature_names)
    ]
