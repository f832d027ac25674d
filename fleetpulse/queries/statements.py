"""Reference implementations in plain DuckDB SQL, against which the queries are tested.

`sql/<query>.sql` defines one query over views named after the input tables. A `{{name}}`
placeholder expands to another statement or a file in `sql/shared/`, wrapped in parentheses.
`{{name: expression}}` does the same and substitutes the expression for `ARG`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_PLACEHOLDER = re.compile(r"\{\{(\w+)(?:: (.+?))?\}\}")


def statement(name: str, argument: str | None = None) -> str:
    """Return the SQL for a query or shared fragment, with all placeholders expanded."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.is_file():
        path = _SQL_DIR / "shared" / f"{name}.sql"
    template = path.read_text(encoding="utf-8")
    if argument is not None:
        template = template.replace("ARG", f"({argument})")
    return _PLACEHOLDER.sub(lambda match: f"(\n{statement(*match.groups())})", template)


def load_sql_statements() -> dict[str, str]:
    """Return all available reference SQL statements, keyed by query name."""
    names = sorted(
        path.name.removesuffix(".sql") for path in _SQL_DIR.iterdir() if path.is_file()
    )
    return {name: statement(name) for name in names}
