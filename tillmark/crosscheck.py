"""DuckDB SQL reference implementations of each query, for validating results on data that fits on one machine.

The statements are stored in the ``sql`` directory of the package that defines the query. They use
straightforward single-node SQL and share no code with the Spark jobs. A statement can select from another by
file name if it declares the dependency in a ``-- uses:`` line.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_duckdb_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all statements by name, inlining dependencies as CTEs so each needs only the input tables."""
    sql_dirs = [*Path(__file__).parent.glob("*/sql"), *extra_dirs]
    sql_texts = {
        file.stem: file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.glob("*.sql")
    }

    def resolve_cte_order(name: str) -> list[str]:
        dependencies = [
            dep
            for line in _USES_DIRECTIVE.findall(sql_texts[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [*(cte for dep in dependencies for cte in resolve_cte_order(dep)), name]
            )
        )

    def build_statement(name: str) -> str:
        cte_definitions = ",\n".join(
            f"{cte} AS (\n{sql_texts[cte]})" for cte in resolve_cte_order(name)
        )
        return f"WITH {cte_definitions}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_texts)}
