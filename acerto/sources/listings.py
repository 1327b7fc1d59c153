"""Pass file listings between scans and DataFrames without collecting them into Python.

A scan's file listing is held in the JVM, where Spark plans its tasks. These functions keep it there
regardless of its size.
"""

import math

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

# A task reads about this many tiny files, which together are no larger than one default split.
TINY_FILES_PER_TASK = 1024
TINY_FILE_BYTES = 128 * 1024


def coalesce_small_files(scan: DataFrame) -> DataFrame:
    """Add `uri` to a `binaryFile` scan and coalesce its tiny files into fewer partitions.

    Spark assumes an open cost of 4 MB per file, so by default it starts a task for every 32 files.
    """
    min_partitions = math.ceil(len(scan._jdf.inputFiles()) / TINY_FILES_PER_TASK)
    num_partitions = max(
        min_partitions, scan.sparkSession.sparkContext.defaultParallelism
    )
    is_tiny = F.col("_metadata.file_size") <= TINY_FILE_BYTES
    tiny_files, other_files = (
        scan.filter(condition).withColumn("uri", F.col("_metadata.file_path"))
        for condition in (is_tiny, ~is_tiny)
    )
    return tiny_files.coalesce(num_partitions).unionByName(other_files)


def list_input_files(scan: DataFrame) -> DataFrame:
    """Return the `uri` of every file in a scan, including files that produce no rows."""
    spark = scan.sparkSession
    uris = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(scan._jdf.inputFiles())
        .toSeq()
    )
    uri_dataset = spark._jsparkSession.createDataset(uris, _get_string_encoder(scan))
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def load_listed_files(reader: DataFrameReader, files: DataFrame) -> DataFrame:
    """Load exactly the files in the `uri` column with the given reader."""
    paths = files.select(
        F.regexp_replace(decode_uri(F.col("uri")), r"[*?\[\]{}\\]", r"\\$0")
    )
    java_paths = getattr(paths._jdf, "as")(_get_string_encoder(files)).collect()
    return DataFrame(reader._jreader.load(java_paths), files.sparkSession)


def with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Pin the scan's partitioning across executions, even if executors are added or removed."""
    spark, java_df = scan.sparkSession, scan._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(java_df.rdd(), java_df.schema()), spark
    )


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI or URI component into a path."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _get_string_encoder(df: DataFrame):
    return getattr(df.sparkSession._jvm, "org.apache.spark.sql.Encoders").STRING()
