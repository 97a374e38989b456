"""Read monthly series that earlier runs saved as JSON arrays of ``[month, number]``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    lit,
    md5,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallychain.functions.dates import month_start, utc_timestamp
from tallychain.functions.parsing import to_finite_double, to_long
from tallychain.session import bind_to_session, clone_session

SERIES = ("count", "mean")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The default open cost of 4 MB per file would pack only a few of these small files into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}
_COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)\z"
)


def scan_saved_series(
    spark: SparkSession, path: str, series: str | None = None
) -> DataFrame:
    """Read each file as ``file_id``, ``run_id``, ``saved_at``, ``series``, ``body`` and ``path``.

    ``run_id`` is the parent folder's name, and ``saved_at`` is the file's modification time.
    By default ``path`` is a folder of runs, and only ``monthly_<series>.json`` files are read.
    If ``series`` is set, every file in the path or glob is read as that series, regardless of name.
    """
    glob_filter = "monthly_*.json" if series is None else "*"
    files_df = _read_whole_files(
        clone_session(spark, _SMALL_FILE_SETTINGS), path, glob_filter
    )
    file_path = col("_metadata.file_path")
    inferred_series = regexp_extract(file_path, r"/monthly_([^/]*)\.json\z", 1)
    series_df = files_df.select(
        xxhash64(file_path).alias("file_id"),
        regexp_extract(file_path, r"/([^/]*)/[^/]*\z", 1).alias("run_id"),
        utc_timestamp("_metadata.file_modification_time").alias("saved_at"),
        coalesce(lit(series), inferred_series).alias("series"),
        col("value").alias("body"),
        file_path.alias("path"),
    )
    return bind_to_session(series_df, spark)


def with_points(files_df: DataFrame) -> DataFrame:
    """Replace ``body`` with an array of typed ``points``, dropping invalid files and elements.

    Each point has a ``month_start``, its array index (``place``), and either a ``tx_count`` for a
    count series or an ``avg_value`` for a mean series.
    """
    series = col("series")

    def parse_point(element: Column, index: Column) -> Column:
        raw_value = when(array_size(element) == 2, get(element, 1))
        return struct(
            month_start(get(element, 0)).alias("month_start"),
            index.alias("place"),
            when(series == "count", to_long(raw_value)).alias("tx_count"),
            when(series == "mean", to_finite_double(raw_value)).alias("avg_value"),
        )

    def is_valid_point(point: Column) -> Column:
        has_value = point["tx_count"].isNotNull() | point["avg_value"].isNotNull()
        return point["month_start"].isNotNull() & has_value

    points = F.filter(transform("elements", parse_point), is_valid_point)
    parsed_df = _with_elements(files_df.filter(series.isin(*SERIES)))
    return parsed_df.select(
        *files_df.drop("body").columns, explode(array(points)).alias("points")
    )


def explode_series_points(files_df: DataFrame) -> DataFrame:
    """Return one typed row per valid point, numbered in month order within its file.

    Points are sorted within each file's array, which avoids a shuffle.
    """
    exploded_points = posexplode(sort_array("points")).alias("offset", "point")
    return (
        with_points(files_df)
        .select("file_id", "run_id", "series", exploded_points)
        .select(
            "file_id",
            (col("offset") + 1).alias("position"),
            "run_id",
            "series",
            "point.month_start",
            "point.tx_count",
            "point.avg_value",
        )
    )


def _read_whole_files(spark: SparkSession, path: str, glob_filter: str) -> DataFrame:
    """Read the text (``value``) and ``_metadata`` of each matching file under ``path``.

    The text reader reinitializes Hadoop's configuration and codecs for every file, which takes far
    longer than reading a small file, so it is used only for compressed files.
    """
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": glob_filter}
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN)
    text = col("content").cast("string").alias("value")
    files_df = spark.read.load(path, format="binaryFile", **read_options)
    if files_df.filter(is_compressed).isEmpty():
        return files_df.select(text, "_metadata")
    uncompressed_df = files_df.filter(~is_compressed).select(text, "_metadata")
    compressed_df = spark.read.text(path, wholetext=True, **read_options).filter(
        is_compressed
    )
    return uncompressed_df.union(compressed_df.select("value", "_metadata"))


def _with_elements(files_df: DataFrame) -> DataFrame:
    """Parse ``body`` into ``elements``, keeping files that are a single JSON array of arrays."""
    # Spark's parser ignores content after the first JSON value. An appended sentinel is reached
    # only if there is none. The body's digest is a safe sentinel, as the body cannot contain it.
    sentinel = md5("body")
    wrapped_json = concat(lit("["), "body", lit(',[["'), sentinel, lit('"]]]'))
    parsed = from_json(
        wrapped_json, "array<array<array<string>>>", _STRICT_JSON_OPTIONS
    )
    return (
        files_df.withColumn("parsed", explode(array(parsed)))
        .filter(get("parsed", 1) == array(array(sentinel)))
        .withColumn("elements", get("parsed", 0))
        .filter(forall("elements", lambda element: element.isNotNull()))
    )
