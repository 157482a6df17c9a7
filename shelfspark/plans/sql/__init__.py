"""Reference DuckDB SQL for the jobs, written against the input tables. Filters and timestamps are example values.

The statements are deliberately not optimized for scale. They document the jobs, and the tests compare each job's
output with its statement. `@name` in a statement expands to the named statement as a subquery.
"""

import re
from importlib.resources import files


def equivalent_sql(name: str) -> str:
    statement = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"@(\w+)", lambda match: f"(\n{equivalent_sql(match[1])}\n)", statement
    )


def statement_names() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
