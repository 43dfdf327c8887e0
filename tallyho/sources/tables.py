"""Readers for the domain tables and for CSV inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.sources.schemas import SCHEMAS, schema_of


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one domain table with its declared schema.

    Unknown table names are read with the file's own schema.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


def read_table_stream(spark: SparkSession, root: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a domain table as a file stream with its declared schema.

    A table stored as a folder is streamed as that folder; a table stored as a
    single file is streamed from its parent folder with a file-name filter.
    New files arriving later are picked up by the running stream.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, header: bool = True) -> DataFrame:
    """Read a CSV file with a header row.

    With a schema (DDL string or StructType) the file is parsed in one pass;
    without one, column types are inferred, which costs an extra pass over the
    data and should be avoided on large inputs.
    """
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


class Tables:
    """Lazy access to the tables stored below one folder: ``Tables(spark, root).order_header``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
