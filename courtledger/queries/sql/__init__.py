"""Reference implementations of the queries in plain DuckDB SQL.

The statements are written for clarity, not for scale, and share no code with the Spark jobs. The
tests compare their results. A ``{{name}}`` placeholder expands to ``name.sql`` as a subquery.

NaN is detected by string comparison, because DuckDB constant-folds ``isnan`` to false when a
Parquet file's statistics omit NaN.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Load and expand ``name.sql``, which expects views named after the data directory's files."""
    return expand_subqueries(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
