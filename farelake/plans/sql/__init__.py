"""What the queries return, stated in plain DuckDB SQL with no regard for scale. The tests compare the two.

A file's first line may read ``-- uses: a, b`` to name other files that it selects from.
"""

from importlib.resources import files

_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    """The names of all statements."""
    return sorted(
        f.name.removesuffix(".sql")
        for f in files(__name__).iterdir()
        if f.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """One statement over the input tables, with those it uses as common table expressions."""
    *used, (_, body) = _resolve_dependencies(name).items()
    if not used:
        return body
    common = ",\n".join(f"{table} AS MATERIALIZED (\n{text})" for table, text in used)
    return f"WITH {common}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str) -> dict[str, str]:
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    header = text.partition("\n")[0]
    ordered: dict[str, str] = {}
    if header.startswith(_DEPENDENCY_PREFIX):
        for used in header.removeprefix(_DEPENDENCY_PREFIX).split(","):
            ordered |= _resolve_dependencies(used.strip())
    return ordered | {name: text}
