"""Run user-supplied SQL against the source tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from scorevigil.sources.schemas import SCHEMAS
from scorevigil.sources.tables import Tables

# Quoted identifiers are matched first and preserved, because they may contain comment or string delimiters.
_COMMENTS_AND_STRINGS = re.compile(
    r"""(`[^`]*`)|--[^\n]*|/\*.*?\*/|\br(['"]).*?\2|(['"])(?:\\.|[^\\])*?\3""", re.S
)


def query_tables(
    tables: Tables,
    sql: str,
    parameters: Mapping[str, object],
    views: Mapping[str, Callable[[], DataFrame]],
) -> DataFrame:
    """Run a Spark SQL query against source tables or ``views``, binding ``:name`` markers to ``parameters``.

    Only tables and views referenced outside comments and string literals are loaded. They are exposed as CTEs
    scoped to this statement, so existing session views are not replaced.
    """
    tokens = set(re.findall(r"\w+", _COMMENTS_AND_STRINGS.sub(r" \1 ", sql.lower())))
    dataframes = tables.read_all({table: [] for table in SCHEMAS if table in tokens})
    dataframes.update(
        {name: build_view() for name, build_view in views.items() if name in tokens}
    )
    if not dataframes:
        return tables.spark.sql(sql, dict(parameters))
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in dataframes)
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return tables.spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", dict(parameters), **dataframes
    )
