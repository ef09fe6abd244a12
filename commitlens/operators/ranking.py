"""Top-k and ordering helpers that stay distributed.

``top_k`` filters a ``row_number`` window; Spark plans it with a partial
WindowGroupLimit before the shuffle, so each map task forwards at most k rows per
group and the final ranking never sorts a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``, numbered 1..k without gaps."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def nearest_rank_percentiles(values: DataFrame, group: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Exact nearest-rank percentiles per group: the least v with count(<= v) >= ceil(p/100 * n).

    Values are first counted per (group, value), which is what crosses the
    network; the running count is then taken over distinct values only.
    ``percents`` maps output column to an integer percent.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = counted.select(group, value, F.sum("_n").over(w).alias("_cum"),
                         F.sum("_n").over(Window.partitionBy(group)).alias("n_matches"))
    aggs = [F.min(F.when(F.col("_cum") * 100 >= F.col("n_matches") * p, F.col(value))).alias(name)
            for name, p in percents.items()]
    return cum.groupBy(group).agg(F.max("n_matches").alias("n_matches"), *aggs)
