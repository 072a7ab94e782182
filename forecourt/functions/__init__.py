"""Column expressions, all composed of Spark's built-in functions."""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


class SqlExpressionRule:
    """Decorate a function that maps a column name to a SQL string so it returns a Column.

    Rules are applied to dozens of columns at once. Building them as SQL strings costs one JVM call
    per rule instead of one per operator. ``sql`` exposes the wrapped function for composing rules.
    """

    def __init__(self, sql: Callable[[str], str]) -> None:
        self.sql = sql
        update_wrapper(self, sql)

    def __call__(self, name: str) -> Column:
        return F.expr(self.sql(name))

    def in_place(self, name: str, source_expr: str | None = None) -> Column:
        """Apply the rule and alias the result as ``name``, for use in wide projections.

        Codegen emits a projection as one Java method, which the JIT compiles slowly or, above
        8,000 bytes, not at all. Repeating the expression triggers subexpression elimination,
        which evaluates it once in a separate method.

        ``source_expr`` is an optional SQL expression to use as input instead of the column.
        """
        expr = self.sql(source_expr or name)
        return F.expr(f"greatest({expr}, {expr}) AS {name}")
