"""Row selection on derived columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column, columns=None) -> DataFrame:
    """Rows of ``df`` for which ``cond`` is true, as a narrow generator.

    Equivalent to ``df.where(cond)``, but the condition is evaluated once,
    after the projections that derive its inputs.  A plain filter on a
    column derived through several projections is pushed below them with
    every alias substituted, which duplicates large CASE/regex expressions
    (the plan can grow by orders of magnitude and stop compiling).  Rows
    flow through an ``inline`` of a zero- or one-element array instead; the
    step is whole-stage code generated and needs no shuffle.

    ``columns`` (default: all) are the columns carried through; name only the
    ones needed later, since the optimizer cannot prune below the generator.
    """
    row = F.struct(*[F.col(c) for c in (columns or df.columns)])
    return df.select(F.inline(F.when(cond, F.array(row))))
