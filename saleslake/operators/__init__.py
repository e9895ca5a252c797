"""DataFrame -> DataFrame operators, grouped by layer."""

from importlib import resources

# Packages holding the reference SQL of the queries, beside their code.
_SQL_PACKAGES = tuple(f"saleslake.operators.{p}" for p in ("bronze", "silver", "kpis", "analytics", "quality", "merge")) \
    + ("saleslake.plans", "saleslake.streaming")


def reference_sql(name: str) -> str:
    """The SQL that states what query ``name`` returns, over the feed tables
    registered as views under their own names (DuckDB dialect)."""
    for pkg in _SQL_PACKAGES:
        path = resources.files(pkg).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name!r}")


def reference_sql_names() -> list[str]:
    names = []
    for pkg in _SQL_PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
