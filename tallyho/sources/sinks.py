"""Writers for dashboard extracts and an incremental order-keyed merge.

Extracts are Parquet folders written with ``mode("overwrite")``: rerunning a
publish replaces the extract instead of appending to it, and the written
folder is read back to confirm its row count.

Keyed extracts are changed by merges and never in place.  A merge writes the
partitions it changes to a new version folder and then adds one small pointer
file, which names the version that each partition is read from.  Readers follow
the newest pointer, so they see a merge as a whole or not at all, and a merge
that was stopped at any point can be run again.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_extract(df: DataFrame, path: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table at ``path``, replacing whatever was there."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`write_extract`."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", True)
    return reader.load(path)


def publish_extracts(spark: SparkSession, extracts: dict[str, DataFrame], folder: str,
                     fmt: str = "parquet") -> DataFrame:
    """Write each named DataFrame to ``<folder>/<name>``; return (extract, row_count)
    with counts taken from what was read back."""
    counts = []
    for name, df in extracts.items():
        path = f"{folder.rstrip('/')}/{name}"
        write_extract(df, path, fmt)
        counts.append((name, read_extract(spark, path, fmt).count()))
    return spark.createDataFrame(counts, "extract string, row_count bigint")


def key_bucket(keys, buckets: int):
    """Stable bucket of one or more key columns, used to partition a keyed table."""
    cols = [F.col(k) if isinstance(k, str) else k for k in (keys if isinstance(keys, (list, tuple)) else [keys])]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")


def _key_list(key) -> list[str]:
    return list(key) if isinstance(key, (list, tuple)) else [key]


def _with_partition(df: DataFrame, keys: list[str], buckets: int, partition_col: str) -> DataFrame:
    if partition_col in df.columns:
        return df
    return df.withColumn(partition_col, key_bucket(keys, buckets))


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and its path constructor."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, to_path = _file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(to_path(folder))] if fs.exists(to_path(folder)) else []


def _pointer(spark: SparkSession, target: str) -> tuple[int, dict[str, str]]:
    """Number of the newest pointer file (0 if none) and the version folder of each partition folder."""
    numbers = [int(name.removesuffix(".json")) for name in _names(spark, f"{target}/_pointers") if name.endswith(".json")]
    if not numbers:
        return 0, {}
    text = spark.read.text(f"{target}/_pointers/{max(numbers):09d}.json", wholetext=True).first()[0]
    return max(numbers), json.loads(text)


def _point_to(spark: SparkSession, target: str, number: int, versions: dict[str, str]) -> None:
    """Publish pointer ``number``: a finished file gets its name in one step, unless another merge took the number."""
    fs, to_path = _file_system(spark, target)
    aside, place = (to_path(f"{target}/_pointers/{name}") for name in (f".{uuid.uuid4().hex}", f"{number:09d}.json"))
    stream = fs.create(aside)
    stream.write(json.dumps(versions).encode())
    stream.close()
    if fs.exists(place) or not fs.rename(aside, place):
        raise RuntimeError(f"another merge into {target} finished first; run this one again")


def _write_version(spark: SparkSession, rows: DataFrame, target: str, partition_col: str) -> dict[str, str]:
    """Write the rows to a new version folder and return it for each partition folder in it."""
    version = f"_version={uuid.uuid4().hex}"
    # Rows of a partition meet in one task, which writes about one file for it.
    rows.repartition(partition_col).write.partitionBy(partition_col).parquet(f"{target}/{version}")
    return {name: version for name in _names(spark, f"{target}/{version}") if name.startswith(f"{partition_col}=")}


def read_keyed_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current rows of a keyed extract; ``schema`` may include its partition column."""
    return _read_partitions(spark, path, schema, _pointer(spark, path)[1])


def _read_partitions(spark: SparkSession, path: str, schema: StructType, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/{version}/{partition}" for partition, version in versions.items()]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)


def merge_by_key(spark: SparkSession, target: str, changes: DataFrame, key, buckets: int = 16,
                 changed_keys: DataFrame | None = None, partition_col: str = "_bucket") -> None:
    """Replace every row of ``target`` whose key (one column or several) appears
    in ``changes`` (or in ``changed_keys``) by the rows of ``changes`` for that
    key; keys not yet present are inserted.

    ``target`` was written by :func:`write_keyed_extract`.  By default it is
    partitioned by a hash bucket of the key; a caller may instead provide the
    column in ``changes`` and ``changed_keys`` (it must be a fixed function of
    the key, such as an order's month plus a bucket) so that routine changes
    land in few partitions.  Only partitions touched by the change set are read
    and written.  Key equality is NULL-safe.

    Rerunning with the same changes gives the same table, also after a stop at
    any point.  Folders of replaced or abandoned versions stay until whoever
    owns the storage removes them.  Without changed keys nothing is written.
    """
    keys = _key_list(key)
    source_keys = changed_keys if changed_keys is not None else changes
    part_cols = [partition_col] if partition_col in source_keys.columns else []
    touched_keys = _with_partition(source_keys.select(*keys, *part_cols).distinct(), keys, buckets, partition_col)
    # At most one value per partition of the table.
    escape = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    touched = {f"{partition_col}={'__HIVE_DEFAULT_PARTITION__' if r[0] is None else escape(str(r[0]))}" for r in touched_keys.select(partition_col).distinct().collect()}
    if not touched:
        return
    number, versions = _pointer(spark, target)
    changed = _with_partition(changes, keys, buckets, partition_col)
    current = _read_partitions(spark, target, changed.schema, {p: v for p, v in versions.items() if p in touched})
    same = [current[k].eqNullSafe(touched_keys[k]) for k in [*keys, partition_col]]
    merged = current.join(touched_keys, same, "left_anti").unionByName(changed)
    # Partitions that lost all their rows are in neither part.
    kept = {p: v for p, v in versions.items() if p not in touched}
    _point_to(spark, target, number + 1, kept | _write_version(spark, merged, target, partition_col))


def write_keyed_extract(df: DataFrame, path: str, key, buckets: int = 16, partition_col: str = "_bucket") -> None:
    """Write a keyed table partitioned by ``partition_col`` (a hash bucket of its
    key unless ``df`` already carries that column), replacing what readers of ``path`` see."""
    spark = df.sparkSession
    number, _ = _pointer(spark, path)
    versions = _write_version(spark, _with_partition(df, _key_list(key), buckets, partition_col), path, partition_col)
    _point_to(spark, path, number + 1, versions)
