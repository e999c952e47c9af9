"""Reference SQL of the analyses, for checking them against another engine.

Each ``<name>.sql`` file beside an operator module states in plain SQL
(DuckDB dialect) what the analysis of that name returns, over the tables
``school_records``, ``upload_files`` and ``upload_lines``. Files that read
``clean_records`` get the shared cleaning step prepended as a CTE.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_FOLDERS = ["operators", "plans", "sources"]


def _read(name: str) -> str | None:
    for folder in _FOLDERS:
        path = _ROOT / folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8").strip()
    return None


def reference_sql(name: str) -> str | None:
    """The complete reference query for ``name``, or None if there is none."""
    body = _read(name)
    if body is None or name == "clean_records" or "clean_records" not in body:
        return body
    clean = _read("clean_records")
    return f"WITH clean_records AS (\n{clean}\n)\n{body}"


def reference_sql_names() -> list[str]:
    """Names of every analysis that has reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_ROOT / folder).glob("*.sql"))
