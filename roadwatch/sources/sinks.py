"""Writing report outputs.

The reports' text format is headerless, unquoted, comma-separated rows, and
every write replaces its target, as a rerun of a job must not mix old and
new results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadwatch.session import work_area


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` column: each row as comma-separated text, nulls empty.

    Integers print as plain decimals and strings as they are, unquoted; no
    report column holds a comma, a quote or a line break.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws(",", *fields).alias("value"))


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` as headerless comma-separated rows."""
    write_text(csv_lines(df), path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read rows written by :func:`write_csv` back with their types."""
    return spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST").csv(path)


def write_text(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the single string column of ``df``, one line per row."""
    df.write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace ``path`` with ``df`` as a Parquet table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps read only the columns they need, and a lost executor costs
    no recomputation of what led to the table.
    """
    path = work_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Rewriting a partition with the same rows is harmless, which makes a job
    that writes one partition per run (or per micro-batch) safe to repeat.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system.exists(jvm_path) and file_system.getFileStatus(jvm_path).isDirectory()


def read_partitions(spark: SparkSession, path: str, schema: str, column: str,
                    values: set[int]) -> DataFrame | None:
    """The rows of the given partitions of ``column``, if any exist; no other folder is read."""
    folders = [f"{path}/{column}={v}" for v in partition_values(spark, path, column) if v in values]
    if not folders:
        return None
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def partition_values(spark: SparkSession, path: str, column: str) -> list[int]:
    """The whole-number values of partition ``column`` directly below ``path``, from one listing."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(jvm_path):
        return []
    names = [entry.getPath().getName() for entry in file_system.listStatus(jvm_path)]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{column}="))
