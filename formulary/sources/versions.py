"""Versioned tables on plain Parquet directories that support overwrites and appends during concurrent reads."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from formulary.sources.folders import glob_paths


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as numbered version directories, each committed by Spark's ``_SUCCESS`` marker.

    Partial writes are never read, and writing an existing version overwrites it. Streaming jobs
    use the batch ID as the version, which makes batch retries idempotent. Old versions are never
    deleted here; tables read with `read_all` depend on all of them.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def versions(self, before: float = math.inf) -> list[int]:
        """List the committed versions lower than ``before`` in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/version-*/_SUCCESS")
        committed_versions = (
            int(marker.split("/")[-2].removeprefix("version-")) for marker in markers
        )
        return sorted(version for version in committed_versions if version < before)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write a DataFrame as the given version, defaulting to the next version number."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        writer = df.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(version)
        )

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the latest version lower than ``before``, or return an empty DataFrame if there is none."""
        return self._read(self.versions(before)[-1:])

    def read_all(self, before: float = math.inf) -> DataFrame:
        """Read the union of all versions lower than ``before``, for append-only tables."""
        return self._read(self.versions(before))

    def _read(self, versions: list[int]) -> DataFrame:
        if not versions:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, versions))

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version:08d}"
