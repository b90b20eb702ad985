"""SQL over parsed triples: register the stream as a table and query it.

The triples are registered as a temporary view with positional column names
(``name, alias, id``) and queried with Spark SQL, so any projection a user
writes runs through Catalyst.  The result is offered as an append stream with
declared types or as a retract stream of ``(is_add, row)`` pairs.  Only
insert-only queries have a retract form here: those that select, filter, explode
or unite rows. Any other query is refused, because its rows could later need
retracting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIPLE_NAMES = ("name", "alias", "id")
PROJECTION_SQL = "SELECT name, alias, id FROM {view}"

# Declared types of the append stream: the id widened to 64 bits.
APPEND_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("alias", T.StringType()),
    T.StructField("id", T.LongType()),
])

# Operators that never take back a row, and what they read from.
_INSERT_ONLY_NODES = {"Project", "Filter", "Generate", "Union", "SubqueryAlias", "View", "OneRowRelation"}


def register_positional(df: DataFrame, view: str, names=TRIPLE_NAMES) -> DataFrame:
    """Register ``df`` as ``view`` with its columns renamed by position."""
    named = df.toDF(*names)
    named.createOrReplaceTempView(view)
    return named


def run_sql(df: DataFrame, view: str = "triples", query: str = PROJECTION_SQL,
            names=TRIPLE_NAMES) -> DataFrame:
    """Register ``df`` (its first ``len(names)`` columns) and run ``query`` over it."""
    spark = df.sparkSession
    register_positional(df.select(*df.columns[:len(names)]), view, names)
    return spark.sql(query.format(view=view))


def _query_operators(result: DataFrame) -> list[str]:
    """Operator names of the analyzed query above the registered views (the
    views' own inputs are not part of the query)."""
    names, view_depth = [], None
    for line in result._jdf.queryExecution().analyzed().toString().splitlines():
        body = line.lstrip(" :+-")
        depth = len(line) - len(body)
        if view_depth is not None:
            if depth > view_depth:
                continue
            view_depth = None
        names.append(body.split(" ", 1)[0])
        if body.startswith("View ("):
            view_depth = depth
    return names


def _is_insert_only(result: DataFrame) -> bool:
    return _INSERT_ONLY_NODES.issuperset(_query_operators(result))


def to_retract_stream(result: DataFrame) -> DataFrame:
    """``is_add`` plus the result columns; every row of an insert-only query is an addition."""
    if not _is_insert_only(result):
        raise ValueError("the query may need retractions; only insert-only queries are supported")
    return result.select(F.lit(True).alias("is_add"), *result.columns)


def to_append_stream(result: DataFrame, schema: T.StructType = APPEND_SCHEMA) -> DataFrame:
    """The result cast to the declared ``schema``, columns matched by position."""
    if len(schema.fields) != len(result.columns):
        raise ValueError("declared schema and query result differ in width")
    return result.select(*[F.col(c).cast(f.dataType).alias(f.name)
                           for c, f in zip(result.columns, schema.fields)])
