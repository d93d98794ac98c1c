"""Jobs over a data folder: each query function takes ``(spark, data_dir)``.

``reference_sql(name)`` returns the DuckDB statement that states what a query
returns, where one can; the tests compare the Spark job with it over the same
tables registered as views under their table names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
