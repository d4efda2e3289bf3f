"""Reference queries, in DuckDB SQL, that specify the expected output of the jobs.

Each package keeps its specs in its ``sql`` directory. They favour clarity over scalability, so their joins can be
expensive. They share no code with the Spark jobs, which are tested against them. ``$name`` references the result
of another spec, and the raw sources are available as tables under their own names.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_spec_names() -> list[str]:
    """Return the names of all SQL specs."""
    return list(_find_sql_files())


def load_spec_sql(name: str) -> str:
    """Load a spec as self-contained SQL, with its references expanded."""
    return expand_spec_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_spec_references(sql: str) -> str:
    """Replace each ``$name`` reference with that spec's SQL as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_spec_sql(match[1])})", sql)
