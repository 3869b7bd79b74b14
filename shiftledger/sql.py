"""DuckDB reference queries that document and validate job output.

Each query is in a ``.sql`` file named after the job, next to the job's module, and may use the
views in ``plans/parsed_feeds.sql``. The jobs themselves never run these queries.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_PATH = Path(__file__).parent / "plans" / "parsed_feeds.sql"


def get_job_sql(job: Callable) -> str | None:
    """Return the job's reference query over its input tables, or None if it has no SQL version."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    views, query = (
        file.read_text(encoding="utf-8") for file in (_SHARED_VIEWS_PATH, path)
    )
    return f"{views}SELECT * FROM (\n{query})"
