"""Reading raw and stored tables with their declared schemas.

A table folder holds one Parquet dataset per table, named `<table>.parquet`.
Reads always apply the declared `StructType`, so types are never inferred; a
strict read additionally compares the file's own schema with the declaration
and fails on any difference instead of silently filling or dropping columns.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from rxspark.schema import SPECS, TableSpec


class SchemaMismatch(ValueError):
    """Raised when a stored file does not carry the declared columns and types."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _shapes(spark: SparkSession, files: list[str]) -> list[tuple[str, list[tuple[str, str]]]]:
    """A file for each distinct schema among Parquet `files`, with that schema.

    Spark's own inference looks at one file. Here each file's footer is read in a
    distributed job, and only one file per distinct schema comes back.
    """
    if len(files) < 2:
        return [(f, _shape(spark.read.parquet(f).schema)) for f in files]

    def read(batches):
        for batch in batches:
            found = []
            for file in batch.column(0).to_pylist():
                system, path = FileSystem.from_uri(unquote(file))
                with system.open_input_file(path) as source:
                    columns = from_arrow_schema(ParquetFile(source).schema_arrow, prefer_timestamp_ntz=True)
                found.append(json.dumps(_shape(columns)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], ["file", "shape"])

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000))
    distinct = listed.mapInArrow(read, "file string, shape string").groupBy("shape").agg(F.min("file").alias("file"))
    return [(r["file"], [tuple(c) for c in json.loads(r["shape"])]) for r in distinct.collect()]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


# Timestamps in CSV feeds, to the microsecond, as Spark writes them with this pattern.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_declared(spark: SparkSession, path: str, schema: StructType, strict: bool = True,
                  fmt: str = "parquet", **options: str) -> DataFrame:
    """Read `path` with `schema`; with `strict`, fail when a Parquet file's schema differs.

    CSV is read with a header line and microsecond timestamps unless `options`
    say otherwise; a field that does not parse as its declared type makes the
    read fail rather than turn into a null.
    """
    if strict and fmt == "parquet":
        files = spark.read.parquet(path).inputFiles()
        for file, found in _shapes(spark, files):
            if found != _shape(schema):
                raise SchemaMismatch(f"{file}: declared {_shape(schema)} but the file holds {found}")
    reader = spark.read.schema(schema)
    if fmt == "csv":
        csv_options = {"header": "true", "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "mode": "FAILFAST",
                       **options}
        return reader.options(**csv_options).csv(path)
    return reader.format(fmt).options(**options).load(path)


def read_table(spark: SparkSession, folder: str, spec: TableSpec | str, strict: bool = False) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    spec = SPECS[spec] if isinstance(spec, str) else spec
    return read_declared(spark, table_path(folder, spec.name), spec.schema, strict=strict)


@dataclass
class Tables:
    """Lazily read tables of one folder, by name: `t.drug`, `t["stock"]`."""

    spark: SparkSession
    folder: str
    strict: bool = False

    def __post_init__(self) -> None:
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name, strict=self.strict)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SPECS:
            raise AttributeError(name)
        return self[name]

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some tables are replaced by the given frames."""
        other = Tables(self.spark, self.folder, self.strict)
        other._frames = {**self._frames, **frames}
        return other
