"""Rows beside the row that follows them in order of their ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Ids looked at to place the ranges, and the most ranges.
SAMPLE, RANGES = 50_000, 5_000


def with_next(docs: DataFrame, id_col: str, carried: list[str], rows: int = 2_000) -> DataFrame:
    """``docs`` with ``next``, a struct of the ``carried`` columns of the row with the next higher id.

    The last row's next is the first.  Rows are dealt into ranges of ids, of
    about ``rows`` rows each while there are few enough; the first row of a
    range also visits the range before it.  Rows without an id follow nothing
    and have a null ``next``.  Rows that share an id follow each other in any
    order.  An empty table gives an empty result.
    """
    placed = docs.where(F.col(id_col).isNotNull())
    n, least = placed.agg(F.count("*"), F.min(id_col)).first()
    sample = sorted(r[0] for r in placed.select(id_col).orderBy(F.xxhash64(id_col)).limit(SAMPLE).collect())
    ranges = max(1, min(RANGES, n // rows))
    bounds = sorted({least, *sample[::-(-len(sample) // ranges) or 1]}) if sample else [0]

    def place(ids: pa.Array) -> pa.Array:
        return pa.array(np.maximum(np.searchsorted(bounds, ids.to_numpy(zero_copy_only=False), "right") - 1, 0))
    own = F.arrow_udf(place, T.LongType())(F.col(id_col))
    # A range's first row is also seen, as a guest after all others, by the range before (the first range's by the last).
    dealt = placed.withColumn("_own", own).withColumn("_range", F.explode(F.when(
        F.col(id_col).isin(bounds), F.array("_own", F.pmod(F.col("_own") - 1, F.lit(len(bounds))) - len(bounds)))
        .otherwise(F.array("_own"))))
    dealt = dealt.withColumn("_guest", F.col("_range") < 0) \
        .withColumn("_range", F.when(F.col("_guest"), F.col("_range") + len(bounds)).otherwise(F.col("_range")))
    order = Window.partitionBy("_range").orderBy("_guest", id_col)
    found = dealt.withColumn("next", F.lead(F.struct(*carried)).over(order)).where(~F.col("_guest")).drop("_own", "_range", "_guest")
    alone = docs.where(F.col(id_col).isNull()).withColumn("next", F.lit(None).cast(found.schema["next"].dataType))
    return found.unionByName(alone)
