"""Tests for input readers and validation. All CSV data here, valid or malformed, is synthetic."""

import csv
import io
import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise import ColumnRoles, check_quality
from foldwise.functions.csv_text import NULL_TOKENS
from foldwise.operators.validation import missing_percent, role_report
from foldwise.runtime import local_table
from foldwise.sources.uploads import UploadLayout, load_uploads, parse_records
from tests.support import assert_rows_equal, get_physical_plan

UPLOAD_SCHEMA = "upload_id bigint, has_target boolean, csv_text string"


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="table.csv"):
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\\NA\t\u2028'), min_size=2, max_size=2), max_size=30
    ),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parse_records_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([["a", "b"], *records])
    uploads_df = local_table(spark, [(1, None, buffer.getvalue())], UPLOAD_SCHEMA)
    parsed_df = parse_records(
        uploads_df, UploadLayout({"b": "string", "a": "string"}, required=[])
    )
    expected = [
        [None if field in NULL_TOKENS else field for field in row] for row in records
    ]
    assert [[row.a, row.b] for row in parsed_df.collect()] == expected


def test_upload_fields_can_have_any_length(table):
    long_field = 'say ""hi"", ' * 50_000
    uploads_df = table([(1, None, f'a\n"{long_field}"')], UPLOAD_SCHEMA)
    parsed_df = parse_records(uploads_df, UploadLayout({"a": "string"}, ["a"]))
    assert parsed_df.first().a == long_field.replace('""', '"')


def test_many_uploads_avoid_shuffle_and_single_large_upload_is_repartitioned(
    spark, table
):
    layout = UploadLayout({"n": "bigint"}, ["n"])
    parallelism = spark.sparkContext.defaultParallelism
    small_uploads_df = spark.range(0, 100, 1, 3 * parallelism).selectExpr(
        "id AS upload_id", "'n' AS csv_text"
    )
    plan = get_physical_plan(parse_records(small_uploads_df, layout))
    assert "Exchange" not in plan and "Python" not in plan

    large_upload_df = table(
        [(1, None, "\n".join(["n", *map(str, range(1, 200_000))]))], UPLOAD_SCHEMA
    )
    parsed_df = parse_records(large_upload_df, layout).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    counts_df = parsed_df.selectExpr(
        "count(*)", "count_if(n = record_no)", "count(DISTINCT task)"
    )
    assert tuple(counts_df.first()) == (
        199_999,
        199_999,
        pytest.approx(parallelism, rel=0.3),
    )


def test_load_uploads_rejects_invalid_files_and_quarantines_malformed_records(
    spark, table, tmp_path
):
    files = [
        (1, True, "y,x\n1,2\n3,four\n5,6,7\n8"),
        (2, None, "x\n1"),
        (3, False, "x\n1"),
        (4, True, None),
        (5, False, 'x\n"never closed\n2'),
    ]
    layout = UploadLayout({"x": "double", "y": "bigint"}, required=["x"], target="y")
    valid_df = load_uploads(table(files, UPLOAD_SCHEMA), layout, str(tmp_path))
    assert_rows_equal(
        valid_df,
        [(1, 1, 2.0, 1), (1, 4, None, 8), (3, 1, 1.0, None), (5, 2, 2.0, None)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejected_files"), [(2, ["y"]), (4, ["x", "y"])]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [
            (1, 2, "x is not a number", "3,four"),
            (1, 3, "more fields than the header", "5,6,7"),
            (5, 1, "x is not a number", '"never closed'),
        ],
    )


def test_column_roles_report_missing_features_before_missing_target(table):
    df = table([(1, 2, 3)], "extra int, b int, a int")
    with pytest.raises(ValueError, match=r"feature columns \['A', 'c'\]"):
        ColumnRoles(["A", "b", "c"], "y").require(df)
    with pytest.raises(ValueError, match=r"target columns \['y'\]"):
        ColumnRoles(["a"], "y").require(df)
    assert ColumnRoles(["a", "b"], "y", "id").select(df).columns == ["a", "b"]
    assert ColumnRoles(None, "extra", "a").select(df).columns == ["a", "b", "extra"]


def test_missing_percent_rounds_half_even_to_two_decimals(spark):
    null_counts = {
        "third": 13_333,
        "too_few": 1,
        "half_down": 10,
        "half_up": 6,
        "half_to_zero": 2,
    }
    columns = [
        f"IF(id < {n_nulls}, NULL, 1) AS {name}"
        for name, n_nulls in null_counts.items()
    ]
    df = spark.range(40_000).selectExpr(*columns)
    expected = {"third": 33.33, "half_down": 0.02, "half_up": 0.02}
    assert (
        dict(missing_percent(df).collect())
        == check_quality(df).missing_percent
        == expected
    )


def test_empty_columns_warn_without_failing(table, caplog):
    df = table([(float("nan"), "", [])], "x double, text string, list array<int>")
    with caplog.at_level(logging.WARNING, "foldwise"):
        assert check_quality(df).empty_columns == ["x"]
    assert "['x']" in caplog.text
    assert check_quality(df.limit(0)).empty_columns == df.columns
    assert missing_percent(df.limit(0)).isEmpty()
    assert {
        row.n_outputs for row in role_report(df.limit(0), ColumnRoles()).collect()
    } == {0}
