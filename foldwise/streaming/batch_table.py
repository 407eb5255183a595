"""Parquet tables that are updated atomically by micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwise.runtime import local_table
from foldwise.sources.storage import ArtifactFolder, overwrite_table

MANIFEST = "current.json"

_EMPTY_MANIFEST = {"last_batch": -1, "levels": {}}


@dataclass(frozen=True)
class BatchTable:
    """A table with one Parquet directory per batch and a manifest that tracks the committed ones.

    Without ``merge``, batches are appended as partitions of one table. Otherwise ``merge`` reduces
    rows to one per key and must give the same result when applied in stages. The active directories
    are then merged on read. Once a level has ``max_folders`` directories, they are compacted into
    one at the next level, so write amplification is logarithmic in the number of batches.
    """

    path: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_folders: int = 16

    def create(self, template_df: DataFrame) -> None:
        """Create an empty, readable table if none exists. ``template_df`` has the batch schema."""
        folder = ArtifactFolder(template_df.sparkSession, self.path)
        if not folder.has(MANIFEST):
            schema = (self.merge(template_df) if self.merge else template_df).schema
            folder.put_document(
                MANIFEST, {**_EMPTY_MANIFEST, "schema": schema.jsonValue()}
            )

    def update(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch idempotently: replaying it leaves the table unchanged."""
        folder = ArtifactFolder(df.sparkSession, self.path)
        manifest = (
            folder.get_document(MANIFEST) if folder.has(MANIFEST) else _EMPTY_MANIFEST
        )
        if batch_id <= manifest["last_batch"]:
            # Stateful operators upstream commit their state only if the batch is consumed.
            df.write.format("noop").mode("append").save()
            return
        levels = dict(manifest["levels"])
        if self.merge:
            level = 0
            while (
                len(level_parts := [p for p in levels if levels[p] == level])
                >= self.max_folders
            ):
                df = df.unionByName(_read_parts(folder, manifest, level_parts))
                levels = {
                    part: part_level
                    for part, part_level in levels.items()
                    if part_level != level
                }
                level += 1
            df = self.merge(df)
            levels[folder.put_table(f"batch-{batch_id}", df)["part"]] = level
        else:
            overwrite_table(df, folder.locate(f"rows/appended_batch={batch_id}"))
        manifest = {
            "last_batch": batch_id,
            "levels": levels,
            "schema": df.schema.jsonValue(),
        }
        folder.publish(MANIFEST, manifest, still_named=levels)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        folder = ArtifactFolder(spark, self.path)
        manifest = folder.get_document(MANIFEST)
        if manifest["last_batch"] < 0:
            return local_table(spark, [], StructType.fromJson(manifest["schema"]))
        if not self.merge:
            df = _read_parts(folder, manifest, ["rows"])
            return df.filter(f"appended_batch <= {manifest['last_batch']}").drop(
                "appended_batch"
            )
        df = _read_parts(folder, manifest, list(manifest["levels"]))
        return self.merge(df) if len(manifest["levels"]) > 1 else df


def _read_parts(folder: ArtifactFolder, manifest: dict, parts: list[str]) -> DataFrame:
    reader = folder.spark.read.schema(StructType.fromJson(manifest["schema"]))
    return reader.parquet(*map(folder.locate, parts))
