"""Reference SQL queries that specify each job's output, which the tests run in DuckDB.

Each query is stored in the ``sql`` folder next to its job and is written for clarity, not scale. A
first line such as ``-- with: current_results`` declares other queries it depends on as CTEs.
"""

from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_WITH = "-- with:"


def names() -> list[str]:
    return sorted(_FILES)


def build_query(name: str) -> str:
    """Build a self-contained query over the input tables, inlining dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_text(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _text(name: str) -> str:
    return _FILES[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the query's transitive dependencies in topological order, followed by ``name``."""
    first_line = _text(name).partition("\n")[0]
    dependencies = (
        first_line.removeprefix(_WITH).split() if first_line.startswith(_WITH) else []
    )
    return list(
        dict.fromkeys(
            [*(n for dep in dependencies for n in _resolve_dependencies(dep)), name]
        )
    )
