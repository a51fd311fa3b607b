"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job whose result it states and reads the tables
as views under their own names.  ``{{other}}`` stands for the statement of
another file.  Tests compare the Spark job with it.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql`` with the statements it builds on."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)


def names() -> list[str]:
    """Names of all expected-result SQL files."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
