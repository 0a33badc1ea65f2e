"""Run SQL queries for a role against only its published datasets.

Each query runs in an isolated session with only those datasets registered as views. Spark analyzes the query, and it
is rejected before any job starts if the analyzed plan reads from any other source.
"""

from __future__ import annotations

import re
from functools import partial
from itertools import product

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewledger.operators.changes import union_all
from viewledger.plans.governance import granted_datasets, publish_for_roles
from viewledger.policy import READ_GRANTS
from viewledger.session import run_in_parallel
from viewledger.sources.database import Database
from viewledger.sources.files import new_scratch_path

# Predefined queries. Each returns a group key, a row count and a total.
REQUESTS = {
    "regions": "SELECT upper(region), count(*), sum(total_seconds) FROM engagement GROUP BY 1",
    "months": "SELECT date_format(recorded_at, 'yyyy-MM'), count(*), sum(seconds) FROM consumption GROUP BY 1",
    "devices": """
        SELECT device, count(*), count(DISTINCT profile_id) FROM access_logs WHERE device IS NOT NULL GROUP BY 1""",
    "accounts": "SELECT status, count(*), sum(balance) FROM subscribers GROUP BY 1",
    "kinds": "SELECT kind, count(*), sum(seconds) FROM consumption JOIN titles ON titles.id = movie_id GROUP BY 1",
}

# Leaf plan nodes that read no stored data: literals, ranges, and references to the query's own CTEs.
_SOURCELESS_PLAN_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
_JAVA_CALL_PATTERN = re.compile(r"\b(reflect|try_reflect|java_method)\(")


def run_as_role(spark: SparkSession, source: str, role: str, query: str) -> DataFrame:
    """Run a SQL query against the role's published directory, ``source``. No other tables need to exist.

    Raises ``PermissionError`` for an unknown role, a non-query statement, or any reference to other data.
    """
    datasets = granted_datasets(role)
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    published_db = Database.standalone(session, source)
    for name in filter(published_db.stored, datasets):
        published_db.table(name).createTempView(name)
    try:
        # Wrap the SQL in a subquery so that write statements fail to parse.
        result = session.sql(f"SELECT * FROM (\n{query.strip().rstrip(';')}\n)")
    except ParseException as error:
        raise PermissionError(
            f"role {role!r} may send only a single, well-formed query"
        ) from error
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
            raise
        result = None
    if result is None or not _reads_only_from(
        result._jdf.queryExecution().analyzed(), datasets
    ):
        raise PermissionError(
            f"role {role!r} may read only its published {', '.join(datasets)}"
        )
    return result


def query_as_role(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish every role's datasets, then run each predefined query as each role, returning its result or a denial."""
    location = target or new_scratch_path(spark, "published")
    publish_for_roles(spark, source, location)

    def run_request(role: str, request: str) -> DataFrame:
        try:
            verdict, result = "allowed", run_as_role(
                spark, f"{location}/{role}", role, REQUESTS[request]
            )
        except PermissionError:
            verdict, result = "denied", spark.sql("SELECT '', bigint(NULL), NULL")
        return result.toDF("group_key", "row_count", "total").select(
            F.lit(role).alias("role_name"),
            F.lit(request).alias("request"),
            "group_key",
            F.lit(verdict).alias("verdict"),
            "row_count",
            F.col("total").cast("decimal(24,2)"),
        )

    return union_all(
        run_in_parallel(
            spark,
            [partial(run_request, *args) for args in product(READ_GRANTS, REQUESTS)],
        )
    )


def _reads_only_from(plan, allowed_views) -> bool:
    """Return whether an analyzed plan, including its subqueries, reads only from the allowed temporary views."""
    if plan.nodeName() == "View":
        return (
            plan.isTempView()
            and plan.desc().identifier().unquotedString() in allowed_views
        )
    # Shell commands and Java calls could read any file.
    if plan.nodeName() == "ScriptTransformation" or _JAVA_CALL_PATTERN.search(
        plan.expressions().toString()
    ):
        return False
    inputs = [
        nodes.apply(i)
        for nodes in (plan.children(), plan.subqueries())
        for i in range(nodes.size())
    ]
    return (
        all(_reads_only_from(node, allowed_views) for node in inputs)
        if inputs
        else plan.nodeName() in _SOURCELESS_PLAN_NODES
    )
