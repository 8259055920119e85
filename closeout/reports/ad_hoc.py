"""Ad hoc SQL queries against a single version of the core tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from closeout.errors import CloseoutError
from closeout.schema import CORE_TABLES, Table
from closeout.sources.locations import open_source
from closeout.sources.source import Source
from closeout.sources.store import Store

# The most common query: orders whose lines have receipts and a given `finalized` value.
RECEIVED_LINES_BY_ORDER = """
SELECT o.purchaseorderid, o.ponumber, count(*) AS line_count, count_if(i.quantity = 0) AS placeholders_at_zero
FROM purchaseorderitems l
JOIN purchaseorders o ON o.purchaseorderid = l.purchaseorderid
LEFT JOIN inventoryitems i ON i.itemid = l.onorderinventoryitemid
WHERE coalesce(l.finalized, 0) = :finalized AND l.quantityreceived > :received_above
GROUP BY o.purchaseorderid, o.ponumber
"""
_OPEN_WITH_ANY_RECEIPT = {"finalized": 0, "received_above": 0}

# Spark SQL functions that can invoke arbitrary Java methods.
_REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")

# Allow plan leaves that read no stored data. Forbid nodes that expand a view or run an external script.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
_FORBIDDEN_NODES = {"View", "ScriptTransformation"}


class QueryNotAllowedError(CloseoutError):
    """Raised when a query references anything other than the core tables and allowed Spark built-ins."""


def query(
    source: Source, sql: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a SELECT that references the three core tables by name and uses `:name` parameter markers.

    Spark binds parameters as values, which prevents SQL injection. The SQL is wrapped in a subquery,
    so non-query statements fail to parse, and no temporary views remain in the session. Queries that
    read other data or call code outside Spark's built-in functions are rejected.
    """
    body = sql.strip().removesuffix(";")
    _validate_in_sandbox(source.spark, body, dict(parameters or {}))
    table_dfs = {table.name: source.read(table) for table in CORE_TABLES}
    statement = _statement(
        lambda table: f"* FROM {{{table.name}}}",
        body.replace("{", "{{").replace("}", "}}"),
    )
    return source.spark.sql(statement, dict(parameters or {}), **table_dfs)


def run_parameterized_query(
    spark: SparkSession,
    data_dir: str,
    sql: str = RECEIVED_LINES_BY_ORDER,
    parameters: Mapping[str, Any] = _OPEN_WITH_ANY_RECEIPT,
    version: int | None = None,
) -> DataFrame:
    """Run a read-only parameterized query against the current tables or a specific store `version`."""
    source = (
        open_source(spark, data_dir)
        if version is None
        else Store(spark, data_dir).version(version)
    )
    return query(source, sql, parameters)


def _statement(build_select: Callable[[Table], str], body: str) -> str:
    ctes = ", ".join(
        f"{table.name} AS (SELECT {build_select(table)})" for table in CORE_TABLES
    )
    return f"WITH {ctes} SELECT * FROM (\n{body}\n)"


def _validate_in_sandbox(
    spark: SparkSession, body: str, parameters: dict[str, Any]
) -> None:
    """Validate the query's analyzed plan without executing it, stubbing each core table with one row of nulls.

    The sandbox session has no temporary views or functions, and disables reflection and SQL on files.
    Any data source remaining in the plan is therefore outside the core tables.
    """
    sandbox = spark.newSession()
    sandbox.conf.set("spark.sql.runSQLOnFiles", "false")
    session_state = sandbox._jsparkSession.sessionState()
    for name in _REFLECTION_FUNCTIONS:
        session_state.functionRegistry().dropFunction(
            session_state.sqlParser().parseFunctionIdentifier(name)
        )

    def build_null_projection(table: Table) -> str:
        return ", ".join(
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in table.schema
        )

    try:
        stack = [
            sandbox.sql(_statement(build_null_projection, body), parameters)
            ._jdf.queryExecution()
            .analyzed()
        ]
    except ParseException:
        raise
    except AnalysisException as error:
        raise QueryNotAllowedError(
            f"The query does not hold on the three tables alone: {error.getMessage()}"
        ) from error
    while stack:
        node = stack.pop()
        name, child_groups = node.nodeName(), (node.children(), node.subqueries())
        if name in _FORBIDDEN_NODES or (
            node.children().isEmpty() and name not in _ALLOWED_LEAF_NODES
        ):
            raise QueryNotAllowedError(
                f"The query reaches beyond the three tables, through a {name}"
            )
        stack += [
            nodes.apply(index)
            for nodes in child_groups
            for index in range(nodes.size())
        ]
