import functools
import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from foldwise.runtime import local_table
from foldwise.session import build_session
from tests.odd_tables import write_edge_case_tables

EDGE_CASE_DATASET = "odd-rows"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def given_dir():
    """Return the provided dataset's directory for ``TEST_SCALE`` (default: the smallest scale)."""
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_SCALE", "sf0.001"))
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp(EDGE_CASE_DATASET)
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="module", params=["given", EDGE_CASE_DATASET])
def data_dir(request):
    return request.getfixturevalue(
        "odd_dir" if request.param == EDGE_CASE_DATASET else "given_dir"
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return functools.partial(local_table, spark)


@pytest.fixture(scope="session")
def sample():
    """Return a small pandas regression dataset with nulls and two high-cardinality columns."""
    rng, n = np.random.default_rng(3), 900
    pdf = pd.DataFrame(
        {
            "id": np.arange(n),
            "hours": rng.normal(5, 2, n),
            "level": rng.integers(0, 6, n).astype(float),
            "kind": rng.choice(["a", "b.c", "d e"], n).astype(object),
            "shop": np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, 400, n)),
            "clerk": [f"c{number}" for number in rng.integers(0, 330, n)],
        }
    )
    effect = 3 * pdf.hours + 8 * (pdf.level > 2) + 4 * (pdf.kind == "a") + pdf.shop % 5
    pdf["y"] = 20 + effect + rng.normal(0, 1, n)
    for name in ("hours", "level", "kind"):
        pdf.loc[rng.random(n) < 0.05, name] = None
    return pdf


@pytest.fixture(scope="session")
def sample_rows(spark, sample, tmp_path_factory):
    """Return the ``sample`` dataset as a Parquet-backed Spark DataFrame."""
    path = str(tmp_path_factory.mktemp("sample") / "rows")
    spark.createDataFrame(pa.Table.from_pandas(sample)).repartition(3).write.parquet(
        path
    )
    return spark.read.parquet(path)
