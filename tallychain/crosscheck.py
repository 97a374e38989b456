"""Independent reference implementations of the queries in DuckDB SQL.

Each package has one file per query in its ``sql`` directory. The files build on the typed views in
``sources/views.sql`` and favour readability over performance, so they serve as a precise
specification and as a way to verify results on an extract of any archive.
"""

from __future__ import annotations

from importlib.resources import files

_PACKAGES = ("sources", "plans", "jobs", "streaming")


def build_cross_check_statements() -> dict[str, str]:
    """Map each query name to a self-contained SQL statement over an archive's raw tables."""
    root = files("tallychain")
    return {
        file.name.removesuffix(".sql"): with_typed_views(file.read_text())
        for package in _PACKAGES
        for file in sorted(
            (root / package / "sql").iterdir(), key=lambda file: file.name
        )
    }


def with_typed_views(statement: str) -> str:
    """Prepend the typed view definitions so the statement can run against the raw tables."""
    views = (files("tallychain") / "sources" / "views.sql").read_text()
    return f"{views}SELECT * FROM (\n{statement}\n)"
