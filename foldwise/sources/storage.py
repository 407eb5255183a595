"""Read and write tables, model artifacts and small reports on any Hadoop-compatible file system."""

import csv
import io
import json
import uuid
from collections import defaultdict, deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RETAINED_VERSIONS = 2

# Parts written by this process, keyed by document path, with one list per document version.
_written_parts: dict[str, deque[list[str]]] = defaultdict(deque)


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, f"org.apache.hadoop.fs.{class_name}")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(str(path))
    file_system = hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified using Spark's default scheme and working directory."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file rather than a directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a data file or a directory with any non-hidden entry."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    statuses = file_system.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        if not statuses.next().getPath().getName().startswith(("_", ".")):
            return True
    return False


def overwrite_table(
    df: DataFrame, path: str, file_format: str = "parquet", **options: Any
) -> None:
    """Write ``df`` to ``path``, replacing the output of a previous run.

    Spark's overwrite mode deletes everything under the path, so this raises ``FileExistsError``
    if it finds anything other than part files and Spark's own metadata files.
    """
    spark = df.sparkSession
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        pattern = _get_hadoop_class(spark, "Path")(
            hadoop_path, f"{{part-*.{file_format},_SUCCESS,_temporary,.*.crc}}"
        )
        if len(file_system.listStatus(hadoop_path)) > len(
            file_system.globStatus(pattern) or ()
        ):
            raise FileExistsError(
                f"{path} holds something other than earlier {file_format} output"
            )
    df.write.save(str(path), format=file_format, mode="overwrite", **options)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a temporary file and rename it to ``path``, so readers never see a partial file."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = _get_hadoop_class(spark, "Path")(
        target_path.getParent(), f".draft-{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.exists(target_path) and file_system.rename(
        temp_path, target_path
    ):
        return
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context = _get_hadoop_class(spark, "FileContext").getFileContext(
        target_path.toUri(), file_system.getConf()
    )
    context.rename(temp_path, target_path, options)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically."""
    write_bytes(spark, path, text.encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    return read_bytes(spark, path).decode()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one JSON document. Floats round-trip exactly."""
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one JSON document."""
    return json.loads(read_text(spark, path))


def write_report(
    spark: SparkSession, path: str, header: Sequence[str], rows: Iterable[Sequence]
) -> None:
    """Write a small report, such as one row per fold, as a single CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows([header, *rows])
    write_text(spark, path, buffer.getvalue())


@dataclass(frozen=True)
class ArtifactFolder:
    """A directory of JSON documents and the large data parts they reference.

    Parts are written under unique names and the document is written last. An interrupted save
    therefore leaves the previous artifact intact, and jobs still scoring with it are unaffected.
    """

    spark: SparkSession
    path: str
    _new_parts: list[str] = field(default_factory=list, init=False, compare=False)

    def locate(self, name: str) -> str:
        """Return the full path of a document or part."""
        return f"{self.path}/{name}"

    def new_part(self, prefix: str) -> str:
        """Register and return a unique part path, relative so that the directory can be moved."""
        self._new_parts.append(f"parts/{prefix}-{uuid.uuid4().hex}")
        return self._new_parts[-1]

    def put_table(self, prefix: str, df: DataFrame) -> dict:
        """Write ``df`` as a Parquet part and return a document entry with its path and schema."""
        part = self.new_part(prefix)
        df.write.parquet(self.locate(part))
        return {"part": part, "schema": df.schema.jsonValue()}

    def get_table(self, entry: dict) -> DataFrame:
        """Read the table referenced by an entry from :meth:`put_table`."""
        schema = StructType.fromJson(entry["schema"])
        return self.spark.read.schema(schema).parquet(self.locate(entry["part"]))

    def put_document(self, name: str, document: Any) -> None:
        """Write a JSON document, overwriting any existing version."""
        write_json(self.spark, self.locate(name), document)

    def publish(
        self, name: str, document: Any, still_named: Iterable[str] = ()
    ) -> None:
        """Commit the document that references the new parts, then delete expired parts.

        ``still_named`` lists older parts that it still references. The previous version's parts
        are retained for in-flight readers. Only parts written by this process are ever deleted.
        """
        self.put_document(name, document)
        versions = _written_parts[qualify_path(self.spark, self.locate(name))]
        owned_parts = {part for version in versions for part in version}
        versions.append([*self._new_parts, *owned_parts.intersection(still_named)])
        self._new_parts.clear()
        if len(versions) > RETAINED_VERSIONS:
            for part in set(versions.popleft()).difference(*versions):
                file_system, hadoop_path = _resolve_hadoop_path(
                    self.spark, self.locate(part)
                )
                file_system.delete(hadoop_path, True)

    def get_document(self, name: str) -> Any:
        """Read a JSON document."""
        return read_json(self.spark, self.locate(name))

    def has(self, name: str) -> bool:
        """Return whether a document exists."""
        return exists(self.spark, self.locate(name))
