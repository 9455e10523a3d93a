"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `<name>.sql` file beside this module computes the result of the job of the
same name over the input tables registered as views (`impressions`,
`impression_lines`, `holdout_scores`). The test suite runs them with DuckDB and
compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every `.sql` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
