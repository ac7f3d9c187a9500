"""Helpers to prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id, when


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression so that downstream filters and joins reuse its value instead of recomputing it.

    The condition is always true, but Spark treats it as non-deterministic and so does not inline the expression into
    pushed-down predicates. Column pruning still applies, but no filter is pushed below the barrier, so apply
    filters first.
    """
    return when(spark_partition_id() >= 0, expr)
