"""Keep filters from being pushed back into expensive projections.

Catalyst pushes a filter below the projection that defines the columns it tests, replacing each
column by its defining expression. For cheap columns that is a win; for columns computed from a
parsed JSON payload it means the payload is parsed (and every reader re-run) once in the filter and
again in the projection, and more when the expression appears in several branches. Passing the rows
through a generator - ``inline`` of a one-element array of structs - stops the pushdown there: the
filter then tests the computed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed before any filter placed on the result."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
