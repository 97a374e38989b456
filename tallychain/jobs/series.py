"""Load the monthly series arrays saved by chart jobs."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallychain.plans import series
from tallychain.sources.saved_series import scan_saved_series


@dataclass(frozen=True)
class SavedSeries:
    """Saved arrays, one per row of ``files``. Unreadable files and elements are skipped."""

    files: DataFrame

    def whole(self) -> DataFrame:
        """Return all points of every series, sorted in chart order."""
        return series.get_sorted_series_points(self.files)

    def previews(self) -> DataFrame:
        """Return the first points of every series, in both saved order and chart order."""
        return series.previews(self.files)

    def revisions(self) -> DataFrame:
        """Return the changes between each file and the previous file of the same series."""
        return series.revisions(self.files)


def load_monthly_series(
    spark: SparkSession, paths: str | Mapping[str, str]
) -> SavedSeries:
    """Load arrays from arbitrary files, directories or globs, each mapped to ``count`` or ``mean``.

    A single path is treated as a directory of runs and scanned for ``monthly_<series>.json`` files.
    """
    kind_by_path = {paths: None} if isinstance(paths, str) else paths
    scans = (
        scan_saved_series(spark, path, kind) for path, kind in kind_by_path.items()
    )
    return SavedSeries(reduce(DataFrame.union, scans))
