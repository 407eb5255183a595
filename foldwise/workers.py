"""Distribute this package to the executors and initialize their Python workers."""

import functools
import gc
import io
import weakref
import zipfile
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

from foldwise.runtime import unique_shared_path
from foldwise.sources.storage import write_bytes

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package sources and ship them to the executors, once per SparkContext.

    Skipped if the package was imported from an archive, since ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
            )
    path = f"{unique_shared_path(spark, 'sources')}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)


@functools.cache
def prepare_for_short_tasks() -> None:
    """Reduce the fixed per-task overhead in this Python worker. Call from within a task."""
    # Workers run garbage collection after every task; freeze to avoid rescanning imported modules.
    gc.collect()
    gc.freeze()
    # Allocate and free a large array so that malloc retains its pages between batches.
    np.empty(2**24, np.uint8)
