"""Chart-ready series, previews and revisions of saved monthly reports.

All functions take ``files``, with one row per saved array, as read by
:mod:`tallychain.sources.saved_series`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tallychain.operators.scans import preceding, add_running_aggregates
from tallychain.sources.saved_series import explode_series_points, with_points
from tallychain.storage.scratch import materialize

PREVIEW_SAVED_LIMIT = 5
PREVIEW_MONTH_LIMIT = 50

_FILE_ORDER = ("run_id", "file_id")


def monthly_count_series(files: DataFrame) -> DataFrame:
    """Return all saved transaction count series, each sorted by month."""
    return _series(files, "count", "tx_count")


def monthly_average_series(files: DataFrame) -> DataFrame:
    """Return all saved mean value series, each sorted by month."""
    return _series(files, "mean", "avg_value")


def get_sorted_series_points(files: DataFrame) -> DataFrame:
    """Return the points of all files, sorted by run, file and month.

    Files are sorted before parsing, and each file's points are then exploded in month order.
    """
    partitioned = files.repartitionByRange(*_FILE_ORDER)
    return explode_series_points(partitioned.sortWithinPartitions(*_FILE_ORDER))


def previews(files: DataFrame) -> DataFrame:
    """Return each file's first 5 points as ``saved`` and its first 50 ``sorted`` by month."""

    def build_preview(name: str, points: Column, limit: int) -> Column:
        return struct(
            lit(name).alias("preview"), F.slice(points, 1, limit).alias("shown")
        )

    preview_array = array(
        build_preview("saved", col("points"), PREVIEW_SAVED_LIMIT),
        build_preview("sorted", sort_array("points"), PREVIEW_MONTH_LIMIT),
    )
    return (
        with_points(files)
        .select(
            "file_id",
            "series",
            size("points").alias("series_length"),
            inline(preview_array),
        )
        .select("*", posexplode("shown").alias("offset", "point"))
        .select(
            "file_id",
            "preview",
            (col("offset") + 1).alias("position"),
            "series",
            "point.month_start",
            "point.tx_count",
            "point.avg_value",
            "series_length",
        )
    )


def revisions(files: DataFrame) -> DataFrame:
    """Diff each file against the previous file in its series.

    Returns one row per ``added``, ``dropped`` or ``revised`` month. Files with no valid points are
    skipped. If a month appears more than once in a file, its last value is used.
    """
    point_value = coalesce(col("point.tx_count").cast("double"), "point.avg_value")
    valid_files = materialize(with_points(files).filter(size("points") > 0))
    sort_key = struct("saved_at", "file_id")
    file_pairs = materialize(
        add_running_aggregates(
            valid_files.drop("points"),
            ["series"],
            [sort_key],
            before=preceding(F.max, sort_key),
        )
        .select(
            "file_id",
            col("before.file_id").alias("previous_file_id"),
            "run_id",
            "series",
        )
        .filter(col("previous_file_id").isNotNull())
    )

    def get_points(join_key: str, is_new: bool) -> DataFrame:
        points = valid_files.select(col("file_id").alias(join_key), "points")
        return file_pairs.join(points, join_key).select(
            *file_pairs.columns,
            lit(is_new).alias("is_new"),
            explode("points").alias("point"),
        )

    def get_last_value(condition: Column) -> Column:
        return max_by(point_value, when(condition, col("point.place")))

    old, new = col("old_value"), col("new_value")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("revised")
    )
    return (
        get_points("file_id", is_new=True)
        .union(get_points("previous_file_id", is_new=False))
        .groupBy(*file_pairs.columns, "point.month_start")
        .agg(
            get_last_value(~col("is_new")).alias("old_value"),
            get_last_value(col("is_new")).alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "file_id",
            "month_start",
            *file_pairs.columns[1:],
            change.alias("change"),
            old,
            new,
        )
    )


def _series(files: DataFrame, series: str, measure: str) -> DataFrame:
    series_files = files.filter(col("series") == series)
    return get_sorted_series_points(series_files).select(
        *_FILE_ORDER, "month_start", measure
    )
