"""DuckDB SQL stating the results of deterministic jobs over the same tables, used to test them."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL, from the ``.sql`` files beside this module."""
    folder = resources.files(__name__)
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
