"""Writers: CSV extracts, text outputs and staged Parquet tables.

Every writer creates a new output folder and refuses one that exists, so
nothing a caller already has is ever replaced or removed.  Table writers
return the DataFrame read back from what was written, so callers continue
from durable output rather than from a lineage that would be recomputed
after a lost executor.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.session import new_run_dir

# CSV options that keep text exactly: quotes, commas, padding and newlines survive.
CSV_WRITE = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"}
CSV_READ = {"header": "true", "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
VERSION_RECORD = "version string, written_ns long"


def export_csv(df: DataFrame, path: str) -> None:
    """Write an extract as CSV with a header row to the new folder ``path``."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an extract written by :func:`export_csv` with a declared schema."""
    return spark.read.schema(schema).options(**CSV_READ).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a Parquet table to the new folder ``path`` and return it read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by \
        else df.sparkSession.read.parquet(path)


def write_text(lines: DataFrame, path: str) -> None:
    """Write a single string column as the new text folder ``path``."""
    lines.write.mode("errorifexists").text(path)


def stage_table(df: DataFrame, path: str) -> DataFrame:
    """Materialise an intermediate result for several later steps.

    Writing to the shared work area (rather than caching on executors)
    cuts the lineage: a lost executor costs a re-read, not a recompute.
    """
    return write_table(df, path)


def publish(spark: SparkSession, root: str, write: Callable[[str], DataFrame | None]) -> DataFrame | None:
    """Let ``write`` fill a new folder and make it the current version of the output ``root``.

    A version is a folder of its own, and a small record names the current one.
    The record is added when the version is complete, so readers see the old
    output or the new one, never a part, and a failed run changes nothing.
    """
    version = uuid.uuid4().hex
    result = write(f"{root}/versions/{version}")
    record = spark.createDataFrame([(version, time.time_ns())], VERSION_RECORD)
    record.coalesce(1).write.mode("append").parquet(f"{root}/current")
    return result


def write_version(df: DataFrame, root: str, write: Callable = write_table) -> DataFrame | None:
    """Write ``df`` as the current version of the output ``root``, in place of the one before."""
    return publish(df.sparkSession, root, lambda path: write(df, path))


def current_version(spark: SparkSession, root: str) -> str:
    """The folder that holds the current version of an output."""
    records = spark.read.schema(VERSION_RECORD).parquet(f"{root}/current")
    return f"{root}/versions/{records.agg(F.max_by('version', 'written_ns')).first()[0]}"


def write_partitions(df: DataFrame, root: str, by: str) -> None:
    """Replace those partitions of the output ``root`` that ``df`` has rows for; the files of all others stay.

    They are written whole as a new version, and a record per partition then names it.
    """
    version = uuid.uuid4().hex
    path = f"{root}/versions/{version}"
    df.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)
    written = df.sparkSession.read.parquet(path).select(F.col(by).cast("string").alias("part")).distinct()
    records = written.select("part", F.lit(version).alias("version"), F.lit(time.time_ns()).alias("written_ns"))
    records.coalesce(1).write.mode("append").parquet(f"{root}/current")


def read_partitions(spark: SparkSession, root: str, by: str) -> DataFrame:
    """The present rows of an output of :func:`write_partitions`, with the partition's column last."""
    records = spark.read.schema(f"part string, {VERSION_RECORD}").parquet(f"{root}/current")
    current = records.groupBy("part").agg(F.max_by("version", "written_ns").alias("version"))
    parts = current.groupBy("version").agg(F.collect_list("part").alias("parts")).collect()
    tables = [spark.read.parquet(f"{root}/versions/{r['version']}").filter(F.col(by).cast("string").isin(r["parts"])) for r in parts]
    return reduce(DataFrame.unionByName, tables)


@contextmanager
def staging(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Intermediate tables that last as long as a ``with`` block.

    The block gets a function that writes a DataFrame under a name and returns it
    read back.  The folder is new, and goes with all tables at the end, also
    after a failure; so what the block computes from them must be written elsewhere within it.
    """
    folder = new_run_dir(spark, name)
    try:
        yield lambda df, table: write_table(df, f"{folder}/{table}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_text_files(lines: DataFrame, path: str, names: list[str]) -> None:
    """Write ``value`` to the new folder ``path``, one text file per ``file`` in ``names``, in the order of ``at``.

    One task writes a file line by line.  A name without lines gives an empty file.
    """
    parts = f"{path}/_parts"
    (lines.repartition("file").sortWithinPartitions("file", "at").select("file", "value")
     .write.mode("errorifexists").partitionBy("file").text(parts))
    hadoop = lines.sparkSession._jvm.org.apache.hadoop.fs
    fs = hadoop.Path(path).getFileSystem(lines.sparkSession._jsc.hadoopConfiguration())
    written = {unquote(d.getPath().getName().removeprefix("file=")): d.getPath() for d in fs.listStatus(hadoop.Path(parts)) if d.isDirectory()}
    for name in names:
        if name in written:
            part, = [f.getPath() for f in fs.listStatus(written[name]) if f.getPath().getName().startswith("part-")]
            fs.rename(part, hadoop.Path(hadoop.Path(path), name))
        else:
            fs.create(hadoop.Path(hadoop.Path(path), name)).close()
    fs.delete(hadoop.Path(parts), True)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``value`` of every line of text files, with its ``file`` and ``at``, which orders the lines of a file."""
    at = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(path).select("value", name.alias("file"), at.alias("at"))


def clean_text_files(spark: SparkSession, in_path: str, out_path: str) -> DataFrame:
    """Remove every quote from text files: the new folder ``out_path`` gets a file of the same name for each.

    Returns the cleaned lines as ``read_text_files`` finds them.  With :func:`publish`, a
    run takes the place of the one before.
    """
    from carepath.functions.text import strip_quotes
    lines = read_text_files(spark, in_path).withColumn("value", strip_quotes(F.col("value")))
    write_text_files(lines, out_path, [unquote(f.rsplit("/", 1)[-1]) for f in lines.inputFiles()])
    return read_text_files(spark, out_path)
