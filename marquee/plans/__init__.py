"""Query plans of the catalogue: each public job takes (spark, tables_dir, **parameters).

Each subpackage keeps beside its code one ``.sql`` file per query that can be stated in plain
SQL over the same tables; the tests run that SQL in DuckDB and compare results.
"""

from __future__ import annotations

from importlib import resources


def load_sql(package: str, name: str) -> str:
    """Text of ``<name>.sql`` stored in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
