"""DuckDB reference SQL for queries whose result SQL can state.

Each ``sql/NAME.sql`` beside this module is the reference for query NAME over
the tables registered as views under their own names.  ``${other}`` inside a
file is replaced by the text of ``sql/other.sql`` (shared sub-queries such as
the clean registry).  Used by the tests to check the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PLACEHOLDER = re.compile(r"\$\{(\w+)\}")


def _expand(text: str, depth: int = 0) -> str:
    if depth > 10:
        raise ValueError("reference SQL placeholders nest too deeply")
    return _PLACEHOLDER.sub(lambda m: _expand((SQL_DIR / f"{m.group(1)}.sql").read_text().strip(), depth + 1), text)


# Shared sub-queries that are not queries of their own.
_FRAGMENTS = {"clean_registry", "keyword_counts", "agent_edges_current", "agent_variables",
              "traffic_filings_clean", "feature_flags", "fanout_registry", "ticket_sectors", "latest_reports"}


def reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in _FRAGMENTS:
            continue
        out[path.stem] = _expand(path.read_text().strip())
    return out
