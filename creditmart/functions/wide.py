"""Performance helpers for very wide projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exclude_from_whole_stage_codegen(column: Column) -> Column:
    """Return the column's value unchanged, but exclude its projection from whole-stage codegen.

    Whole-stage codegen emits a projection as a single method. The JVM does not JIT-compile methods
    over 8,000 bytes, which makes scoring 50 trees about eight times slower. A projection with a
    higher-order function is split into many short methods instead. Unlike
    ``spark.sql.codegen.hugeMethodLimit``, this requires no change to the caller's session config.
    """
    return F.transform(F.array(column), lambda x: x)[0]
