"""Reference SQL statements (DuckDB dialect) that define each job's expected output.

Each statement is a ``.sql`` file next to the job's code and reads the input tables by name.
An ``{{other}}`` placeholder expands to the statement of that name, as a subquery. The test suite
checks every job's output against its statement.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of each SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the named statement, recursively expanding its placeholders into subqueries."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
