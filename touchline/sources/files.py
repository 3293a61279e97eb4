"""Directory and partition helpers for any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Collection

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from touchline.operators.bounded import create_local_dataframe

# Tables consist mostly of high-cardinality IDs, which Snappy would barely compress.
COMPRESSION = "zstd"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def list_partition_values(spark: SparkSession, folder: str, column: str) -> set[str]:
    """Return the partition values of ``column`` in a table directory."""
    split_names = (name.partition("=") for name in list_names(spark, folder))
    return {value for name, _, value in split_names if name == column}


def read_partitions(
    spark: SparkSession, folder: str, ddl: str, column: str, values: Collection[str]
) -> DataFrame:
    """Read the given existing partitions, with ``column`` as a string, without listing others."""
    ddl = f"{ddl}, {column} string"
    if not values:
        return create_local_dataframe(spark, [], ddl)
    partition_paths = [f"{folder}/{column}={value}" for value in sorted(values)]
    return spark.read.schema(ddl).option("basePath", folder).parquet(*partition_paths)


def overwrite_partitions(df: DataFrame, folder: str, *columns: str) -> None:
    """Overwrite only the partitions present in ``df``, committing once all tasks have succeeded."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(folder, compression=COMPRESSION)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, which PySpark does not wrap."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
