"""Named entry points for all analyses and jobs, each taking a session and an archive folder.

These functions only select the inputs. Job output is written to scratch storage, then read back
and returned. Call the job directly to keep its output.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallychain.queries import models, reports, scams, streams, tables, usage

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public query functions defined in this package's modules, keyed by name."""
    return {
        name: function
        for module in (reports, tables, usage, scams, streams, models)
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
