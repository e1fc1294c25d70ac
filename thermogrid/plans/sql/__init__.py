"""Reference SQL (DuckDB dialect) stating what some queries return, over the input tables as views.

Each file is named for the table it computes; tests compare the Spark query with it. A statement may read the
result of another one by its name (e.g. `clean_weather`); `composed` supplies those as common table expressions.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of `<name>.sql` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def composed(main: str, *inputs: str) -> str:
    """`main` with the statements named in `inputs` available to it under their own names."""
    body = "\n".join(line for line in statement(main).splitlines() if not line.lstrip().startswith("--")).strip()
    ctes = ",\n".join(f"{name} AS (\n{statement(name)}\n)" for name in inputs)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
