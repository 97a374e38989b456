"""DuckDB reference SQL for the corpus queries, run against a ``documents`` table.

The statements favour the most direct formulation over speed. Where a query adds a learned or
scheduled result, the reference SQL returns only the columns that can be compared exactly.
"""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return (files("tallychain.llm") / "sql" / f"{name}.sql").read_text()


NEAR_DUPLICATES_SQL = _load_sql("near_duplicates")
LICENSE_PHRASES_SQL = _load_sql("license_phrases")
QUALITY_COUNTS_SQL = _load_sql("quality_counts")
