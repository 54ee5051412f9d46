"""Reading switch log files from a directory tree.

Log files are named ``psx_<feed>_<yyyy-MM-dd HH:mm:ss>.<ext>``: the name holds
a space and colons.  Hadoop's checksumming local file system rejects such
names, so local reads use the raw local file system (the two ``fs.file`` options
only affect ``file:`` paths).  Directories are listed by Spark, in parallel,
with ``pathGlobFilter`` and ``recursiveFileLookup``; a ``*`` in the path itself
would not match these names.  Every field is exactly the text between delimiters,
and columns bind to each file's own first line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.config import LOG_COLUMNS
from flowmart.workspace import fresh_folder

FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "recursiveFileLookup": "true",
}


def decoded_file_name() -> Column:
    """The file's base name exactly as on disk (Spark reports it URL-encoded)."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def list_files(spark: SparkSession, root: str, glob: str = "psx_*") -> DataFrame:
    """Paths of the files under ``root`` whose names match ``glob``; contents are not read."""
    return (
        spark.read.format("binaryFile").options(**FS_OPTIONS).option("pathGlobFilter", glob)
        .load(root).select(F.col("path").alias("file_path"))
    )


def _lines(reader, root: str | list[str], ext: str) -> DataFrame:
    """Every line after a file's first one, with its number and that first line as ``header``.

    A file is read as one row, since only its first line tells what its columns are;
    a log file covers ten minutes of one switch.
    """
    files = reader.options(**FS_OPTIONS).option("pathGlobFilter", f"psx_*.{ext}").text(root, wholetext=True)
    lines = F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1)
    return files.select(
        decoded_file_name().alias("sourceFile"), F.col("_metadata.file_path").alias("file_uri"),
        F.substring_index("value", "\n", 1).alias("header"), lines.alias("lines"),
    ).select("sourceFile", "file_uri", "header", F.posexplode("lines").alias("line_no", "line")).where("line_no > 0")


#: Files up to this size are read by one task each.
WHOLE_FILE_BYTES = 64 << 20


def _lines_of_blocks(spark: SparkSession, root: str | list[str], ext: str) -> DataFrame:
    """The same rows as ``_lines``, with large files read block by block in several tasks.

    A first pass counts the lines of each block and keeps the files' first lines; a
    line's number is then its place in the block after the lines of earlier blocks.
    Should the blocks be cut otherwise in the second pass, the scan fails.
    """
    lines = spark.read.options(**FS_OPTIONS).option("pathGlobFilter", f"psx_*.{ext}").text(root, lineSep="\n").select(
        decoded_file_name().alias("sourceFile"), F.col("_metadata.file_path").alias("file_uri"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    in_file = Window.partitionBy("file_uri").orderBy("start")
    blocks = lines.groupBy("file_uri", "start").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"), F.min_by("line", "at").alias("line"))
    # Written out, so that its size is known when Spark chooses how to join it.
    counted = fresh_folder(spark, "log-blocks")
    blocks.select("file_uri", "start", "first", "lines", F.first("line").over(in_file).alias("header"),
                  (F.sum("lines").over(in_file) - F.col("lines")).alias("earlier")).write.parquet(f"{counted}/{ext}")
    place = F.col("at") - F.col("first")
    number = F.when(place.between(0, F.col("lines") - 1), F.col("earlier") + place) \
              .otherwise(F.raise_error(F.lit("log files or their blocks changed while they were read")))
    return lines.join(spark.read.parquet(f"{counted}/{ext}"), ["file_uri", "start"], "left").select(
        "sourceFile", "file_uri", "header", number.cast("int").alias("line_no"), "line").where("line_no > 0")


def bind_fields(lines: DataFrame, ext: str) -> DataFrame:
    """Raw lines of one dialect's files bound to their own file's header.

    Each field is the text between delimiters, a trailing ``\\r`` removed; an empty
    or missing field is null, as is a column that the header lacks.  Columns may
    come in any order and beside others, and the duration column may be spelt
    ``Duartion`` or ``Duration``.  ``well_formed`` says whether the line has as many
    fields as the header.
    """
    delimiter = "\\|" if ext == "txt" else ","
    fields = lambda line: F.split(F.regexp_replace(line, "\r$", ""), delimiter, -1)
    names = F.transform(fields("header"), lambda n: F.when(n == "Duration", "Duartion").otherwise(n))
    split = lines.withColumn("names", names).withColumn("fields", fields("line"))
    field = lambda name: F.get("fields", (F.array_position("names", F.lit(name)) - 1).cast("int"))
    return split.select(
        "sourceFile", "file_uri", "line_no", "line", *[F.nullif(field(n), F.lit("")).alias(n) for n in LOG_COLUMNS],
        (F.size("fields") == F.size("names")).alias("well_formed"))


def scan_logs(spark: SparkSession, root: str | list[str], ext: str, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
    """Data lines of every ``.<ext>`` log file under ``root`` (or in a list of files) as raw text columns.

    One row per line that is not the file's header; columns are named by the
    header (misspelt ``Duartion`` kept); a missing trailing field is null.
    Files above ``whole_file_bytes`` are read by several tasks.
    """
    files = spark.read.format("binaryFile").options(**FS_OPTIONS).option("pathGlobFilter", f"psx_*.{ext}").load(root)
    largest = files.agg(F.max("length")).first()[0] or 0
    lines = _lines(spark.read, root, ext) if largest <= whole_file_bytes else _lines_of_blocks(spark, root, ext)
    return bind_fields(lines, ext)


def stream_lines(spark: SparkSession, root: str, ext: str, max_bytes: int) -> DataFrame:
    """Raw lines of newly arriving ``.<ext>`` log files, whole files of about ``max_bytes`` per micro-batch;
    bind each micro-batch with ``bind_fields``."""
    return _lines(spark.readStream.option("maxBytesPerTrigger", max_bytes), root, ext).withColumn("ext", F.lit(ext))


def header_repair(raw: DataFrame) -> DataFrame:
    """Rename the misspelt ``Duartion`` column to ``Duration``."""
    return raw.withColumnRenamed("Duartion", "Duration")
