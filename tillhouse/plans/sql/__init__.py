"""What each exact plan returns, stated in plain DuckDB SQL with no regard for scale. The tests compare the two.

Each file holds one query. A ``-- uses:`` line names the other files that it reads as tables.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def load_query(name: str) -> str:
    """The query of ``<name>.sql`` with everything it uses, ready to run over the raw tables."""
    parts: dict[str, str] = {}

    def add(part: str) -> None:
        text = files(__name__).joinpath(f"{part}.sql").read_text(encoding="utf-8")
        for line in text.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for used in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add(used.strip())
        parts.setdefault(part, text)

    add(name)
    tables = ",\n".join(f"{part} AS (\n{text})" for part, text in parts.items())
    return f"WITH {tables}\nSELECT * FROM {name}"
