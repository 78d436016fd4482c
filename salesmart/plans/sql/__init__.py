"""DuckDB statements of what some named queries return, used to test them.

Each ``NAME.sql`` file states, over tables registered as views under their
own names, the rows the query of that name must return. ``{{NAME}}`` in a
statement stands for another one.
"""

from __future__ import annotations

import re
from importlib import resources


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda other: load(other[1]), text)


def load_all() -> dict[str, str]:
    return {p.name[:-4]: load(p.name[:-4]) for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")}
