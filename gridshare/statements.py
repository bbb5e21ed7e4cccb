"""Reference implementations of the jobs in plain DuckDB SQL over the input tables, used to validate results.

Each ``sql`` directory holds one SELECT per file. A file may reference another by name, as if it were a table. The
SQL geometry uses ray casting over edges, so its algorithms are independent of the Spark jobs.
"""

import re
from pathlib import Path

FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}

# CTEs that are too expensive unless the consuming query's layer filter is pushed down into them.
INLINED_STATEMENTS = {
    "layer_shapes",
    "probe_points",
    "covering_shapes",
    "meeting_shapes",
    "common_areas",
}


def build_statement(name: str) -> str:
    """Build a self-contained query from the named SQL file, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = FILES[cte_name].read_text(encoding="utf-8")
        for table in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if table in FILES and table not in ctes:
                add_cte(table)
        ctes[cte_name] = (
            f"{cte_name} AS {'NOT MATERIALIZED ' if cte_name in INLINED_STATEMENTS else ''}(\n{sql})"
        )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
