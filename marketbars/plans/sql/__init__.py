"""DuckDB SQL stating what a query returns, one `.sql` file per query.

Each file reads the landed tables as views named after them. The tests
run a query and its SQL over the same small tables and compare.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every `.sql` file beside this module.

    A statement may read another one's rows by its name in braces.
    """
    texts = {item.name[:-4]: item.read_text() for item in resources.files(__name__).iterdir()
             if item.name.endswith(".sql")}

    def whole(name: str) -> str:
        return re.sub(r"\{(\w+)\}", lambda m: f"({whole(m[1])})" if m[1] in texts else m[0], texts[name])

    return {name: whole(name) for name in texts}
