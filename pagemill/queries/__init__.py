"""Every job and report as a function of (spark, data_dir), where data_dir is a crawl dataset.

Queries that write output use the shared scratch folder and return what they read back.
Where a query can be expressed in SQL, `sql/` holds the equivalent DuckDB statement as an independent
reference implementation for the tests.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_equivalent_sql(name: str) -> str:
    """Load `sql/<name>.sql`, replacing each `{{other}}` with that file's statement as a subquery."""
    template = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_equivalent_sql(match[1])})", template
    )
