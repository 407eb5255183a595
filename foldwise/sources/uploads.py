"""Parse and validate uploaded CSV files stored one per table row, each with its own header.

The table has ``upload_id``, the file contents in ``csv_text`` and, when a target is validated,
``has_target`` (NULL means true). Large tables are parsed without repartitioning: each file is a
single cell, so even the largest costs about as much as one input split. In a small table one file
could cause skew, so files are split into chunks of lines and distributed across all cores.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwise.frames import aggregate
from foldwise.functions import csv_text
from foldwise.functions.sql import array, literal, literals, literal_at, quote
from foldwise.runtime import run_in_parallel, materialize, spread
from foldwise.sources.storage import overwrite_table

LINES_PER_RUN = 1000

_REJECTED_CONDITION = "size(absent) > 0 OR target_missing"
_FIELD_RULES = {
    "bigint": (csv_text.is_integer, "an integer"),
    "double": (csv_text.is_number, "a number"),
}


@dataclass(frozen=True)
class UploadLayout:
    """Expected schema and constraints for uploaded files.

    ``types`` maps each selected column to ``bigint``, ``double`` or ``string``. A file must have
    the ``required`` columns, and the ``target`` unless its ``has_target`` is false. Other selected
    columns are NULL when missing from a file. Columns in ``filled`` must be non-null in each record.
    """

    types: Mapping[str, str]
    required: Sequence[str]
    target: str | None = None
    filled: Sequence[str] = ()


def _with_header(uploads: DataFrame) -> DataFrame:
    # Wrap values in explode(array(...)) so downstream filters do not recompute them for each use.
    line_expr = f"explode(array({csv_text.header_line('csv_text')})) AS header_line"
    fields_expr = f"explode(array(coalesce({csv_text.split_fields('header_line')}, array()))) AS header"
    return uploads.selectExpr("*", line_expr).selectExpr("*", fields_expr)


def _with_absent_columns(uploads: DataFrame, layout: UploadLayout) -> DataFrame:
    target_missing = "false"
    if layout.target:
        has_column = f"array_contains(header, {literal(layout.target)})"
        target_missing = f"coalesce(has_target, true) AND NOT {has_column}"
    return _with_header(uploads).selectExpr(
        "*",
        f"array_except(array({literals(sorted(layout.required))}), header) AS absent",
        f"{target_missing} AS target_missing",
    )


def _explode_lines(uploads: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per line with its parsed ``fields``. The header has ``record_no`` 0."""
    offsets_expr = f"sequence(0, size(lines), {LINES_PER_RUN})"
    chunks_expr = (
        f"transform({offsets_expr}, start -> slice(lines, start + 1, {LINES_PER_RUN}))"
    )
    split_df = uploads.selectExpr(
        "*", f"explode(array({csv_text.split_lines('csv_text')})) AS lines"
    )
    chunks_df = split_df.selectExpr(
        "upload_id",
        *passthrough_columns,
        "size(lines) - 1L AS n_records",
        f"posexplode({chunks_expr}) AS (run_no, run)",
    )
    lines_df = spread(chunks_df, "upload_id", "run_no").selectExpr(
        "*", "posexplode(run) AS (line_no, line)"
    )
    return lines_df.selectExpr(
        "*",
        f"bigint(run_no) * {LINES_PER_RUN} + line_no AS record_no",
        f"explode(array({csv_text.split_fields('line')})) AS fields",
    )


def _extract_records(uploads: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record, with the text of ``columns[i]`` in ``value_i``."""
    position_exprs = [
        f"int(array_position(header, {literal(name)})) - 1" for name in columns
    ]
    indexed_df = uploads.selectExpr(
        "*", f"{array(position_exprs)} AS places", "size(header) AS n_columns"
    )
    value_exprs = [
        f"{csv_text.normalize_nulls(f'get(fields, places[{index}])')} AS value_{index}"
        for index in range(len(columns))
    ]
    records_df = _explode_lines(indexed_df, "places", "n_columns").filter(
        "record_no > 0"
    )
    too_long_expr = "size(fields) > n_columns AS too_long"
    return records_df.selectExpr(
        "upload_id", "record_no", "line", too_long_expr, *value_exprs
    )


def check_headers(uploads: DataFrame, layout: UploadLayout) -> DataFrame:
    """Classify each header as ``missing_features``, ``missing_target`` or ``ok``, in that order."""
    return _with_absent_columns(uploads, layout).selectExpr(
        "upload_id",
        "CASE WHEN size(absent) > 0 THEN 'missing_features'"
        " WHEN target_missing THEN 'missing_target' ELSE 'ok' END AS verdict",
        "array_join(absent, ',') AS missing_features",
        "target_missing",
    )


def rejected_files(uploads: DataFrame, layout: UploadLayout) -> DataFrame:
    """Return the files missing required columns, listing those columns in ``absent_columns``."""
    missing_expr = f"IF(target_missing, array_append(absent, string({literal(layout.target)})), absent)"
    return (
        _with_absent_columns(uploads, layout)
        .filter(_REJECTED_CONDITION)
        .selectExpr("upload_id", f"{missing_expr} AS absent_columns")
    )


def parse_records(uploads: DataFrame, layout: UploadLayout) -> DataFrame:
    """Parse the accepted files into typed records, numbered from 1 within each file.

    ``reason`` is NULL for valid records. Invalid records have a ``reason`` and their raw ``line``.
    """
    accepted_df = _with_absent_columns(uploads, layout).filter(
        f"NOT ({_REJECTED_CONDITION})"
    )
    error_cases = ["WHEN too_long THEN 'more fields than the header'"]
    cast_exprs = []
    for index, (name, data_type) in enumerate(layout.types.items()):
        value_col = f"value_{index}"
        cast_exprs.append(
            f"IF(reason IS NULL, CAST({value_col} AS {data_type}), NULL) AS {quote(name)}"
        )
        if name in layout.filled:
            error_cases.append(
                f"WHEN {value_col} IS NULL THEN {literal(f'{name} is missing')}"
            )
        if data_type in _FIELD_RULES:
            is_valid, type_description = _FIELD_RULES[data_type]
            reason = literal(f"{name} is not {type_description}")
            error_cases.append(
                f"WHEN {value_col} IS NOT NULL AND NOT {is_valid(value_col)} THEN {reason}"
            )
    return (
        _extract_records(accepted_df, list(layout.types))
        .selectExpr("*", f"CASE {' '.join(error_cases)} END AS reason")
        .selectExpr(
            "upload_id",
            "record_no",
            *cast_exprs,
            "reason",
            "IF(reason IS NULL, NULL, line) AS line",
        )
    )


def load_uploads(
    uploads: DataFrame, layout: UploadLayout, output_dir: str
) -> DataFrame:
    """Return the valid, typed records of the accepted files and quarantine the invalid ones.

    Rejected files are listed in ``output_dir/rejected_files``. Invalid records are written to
    ``output_dir/quarantine`` with their upload ID, record number, reason and original line.
    """

    def write_rejected_files() -> None:
        overwrite_table(rejected_files(uploads, layout), f"{output_dir}/rejected_files")

    def parse_and_quarantine() -> DataFrame:
        records_df = materialize(parse_records(uploads, layout), "records")
        invalid_df = records_df.filter("reason IS NOT NULL").select(
            "upload_id", "record_no", "reason", "line"
        )
        overwrite_table(invalid_df, f"{output_dir}/quarantine")
        return records_df.filter("reason IS NULL").drop("reason", "line")

    valid_df, _ = run_in_parallel(
        uploads.sparkSession, [parse_and_quarantine, write_rejected_files]
    )
    return valid_df


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Infer the type of each column in each file from its values.

    The type is ``integer``, ``float`` (numeric, nulls allowed), ``boolean`` or ``text``.
    """
    # Include the header line as a NULL value so that columns with no data still get a row.
    fields_df = (
        _explode_lines(_with_header(uploads), "header")
        .selectExpr(
            "*", "posexplode(slice(fields, 1, size(header))) AS (column_index, field)"
        )
        .selectExpr(
            "*",
            "header[column_index] AS column_name",
            f"IF(record_no > 0, {csv_text.normalize_nulls('field')}, NULL) AS value",
        )
    )
    column_stats_df = aggregate(
        fields_df,
        ["upload_id", "column_index", "column_name", "n_records"],
        "n_records - count(value) AS n_missing",
        f"bit_or({csv_text.infer_type_flag('value')}) & ~{csv_text.GAP} AS kinds",
    )
    inferred_type_expr = f"""CASE
        WHEN n_records = 0 THEN 'text'
        WHEN kinds = {csv_text.INTEGER} AND n_missing = 0 THEN 'integer'
        WHEN kinds & {csv_text.BOOLEAN | csv_text.TEXT} = 0 THEN 'float'
        WHEN kinds = {csv_text.BOOLEAN} AND n_missing = 0 THEN 'boolean'
        ELSE 'text' END AS inferred_type"""
    return column_stats_df.selectExpr(
        "upload_id",
        "column_index",
        "column_name",
        inferred_type_expr,
        "n_records",
        "n_missing",
    )


def find_invalid_numbers(
    uploads: DataFrame, numeric_columns: Sequence[str]
) -> DataFrame:
    """Report the count and first occurrence of any non-numeric values per file and numeric column."""
    values_expr = array(f"value_{index}" for index in range(len(numeric_columns)))
    fields_df = (
        _extract_records(_with_header(uploads), numeric_columns)
        .selectExpr(
            "upload_id", "record_no", f"posexplode({values_expr}) AS (place, value)"
        )
        .filter("value IS NOT NULL")
        .selectExpr("*", f"IF({csv_text.is_number('value')}, NULL, value) AS invalid")
    )
    # Pre-aggregate each column's valid fields into one row before any string comparison.
    counts_df = aggregate(
        fields_df,
        ["upload_id", "place", "invalid"],
        "count(*) AS n",
        "min(record_no) AS record_no",
    )
    invalid_record_expr = "IF(invalid IS NULL, NULL, record_no)"
    return aggregate(
        counts_df.selectExpr(
            "*", f"{literal_at(numeric_columns, 'place')} AS column_name"
        ),
        ["upload_id", "column_name"],
        "sum(n) AS n_values",
        "sum(IF(invalid IS NULL, 0, n)) AS n_invalid",
        f"min({invalid_record_expr}) AS first_record_no",
        f"min_by(invalid, {invalid_record_expr}) AS first_invalid",
    ).filter("n_invalid > 0")
