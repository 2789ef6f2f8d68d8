"""Real text files: lines with their numbers, and landed objects written out as files.

Lines are numbered in parallel. Each block of a file knows how many lines it has,
so only these counts, a few per file, are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakegate.operators.scans import written
from lakegate.sources.files import _fs


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the text files below ``path``: file_id, line_no (from 1) and text without its line feed.

    A file's id is its path below ``path``. A folder named ``object_key=...``, as
    :func:`write_objects` makes them, is one file in parts, and its id is that key.
    """
    # Stored, as opening many small files takes longer than reading them.
    raw = written(
        spark.read.options(lineSep="\n", recursiveFileLookup="true").text(path).select(
            F.col("_metadata.file_path").alias("part"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("text"),
        )
    )
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(fs_path).toUri().getPath().rstrip("/")
    named = F.regexp_extract("part", "/object_key=([^/]*)/[^/]*$", 1)
    # Spark reports paths as URIs, and escapes what a folder name can't hold once more.
    plain = F.url_decode(F.replace(F.col("part"), F.lit("+"), F.lit("%2B")))
    key = F.url_decode(F.url_decode(F.replace(named, F.lit("+"), F.lit("%252B"))))
    file_id = F.when(named != "", key).otherwise(F.substring_index(plain, f"{root}/", -1))
    # The lines of a block have consecutive places, as one task reads them in order.
    blocks = raw.groupBy("part", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines")).withColumn("file_id", file_id)
    earlier = Window.partitionBy("file_id").orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = written(blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines"))
    return raw.join(blocks, ["part", "block"]).select(
        "file_id", (F.col("place") - F.col("first") + F.col("before") + 1).alias("line_no"), "text"
    )


def write_objects(uploads: DataFrame, lines: DataFrame, path: str) -> None:
    """Write each upload as a text file below ``path``, every line followed by a line feed.

    A file is a folder named for the object's key; a large one has several parts,
    whose order by name is that of the lines. An upload without lines gives no file here; see :func:`write_empty_objects`.
    """
    text = lines.select("file_id", "line_no", "text").join(uploads.select("file_id", "object_key"), "file_id")
    ordered = text.repartitionByRange("object_key", "line_no").sortWithinPartitions("object_key", "line_no")
    # Each task moves its own files into place; by default one process would move them all, one by one, at the end.
    own_moves = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
    ordered.select("object_key", "text").write.partitionBy("object_key").options(lineSep="\n", **own_moves).text(path)


def write_empty_objects(uploads: DataFrame, path: str) -> None:
    """Create an empty file, or a folder for a key that ends with a slash, below ``path`` for each upload.

    Meant for a store's markers, which are few: they are made one by one.
    """
    for row in uploads.select("object_key").toLocalIterator():
        fs, place = _fs(uploads.sparkSession, f"{path}/{row.object_key}")
        if row.object_key.endswith("/"):
            fs.mkdirs(place)
        else:
            fs.create(place).close()
