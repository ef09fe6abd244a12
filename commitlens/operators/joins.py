"""A join that holds when a few keys have most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000


def join_hot_keys(rows: DataFrame, table: DataFrame, keys: list[str], weight: str, spread: str,
                  how: str = "inner", total: int | None = None) -> DataFrame:
    """Join ``rows`` with ``table``, which has one row per key and in ``weight`` the key's number of rows.

    Keys with over a thousandth of all rows are broadcast: there are fewer than a thousand of them,
    whatever the data. Their rows then pass the shuffle of the other keys dealt out by ``spread``.
    ``how`` is inner or left; ``weight`` is not returned. Null keys match nothing. ``total`` is the sum of
    the weights, where it is known.
    """
    values = [c for c in table.columns if c not in keys and c != weight]
    if total is None:
        total = table.agg(F.sum(weight)).first()[0] or 0
    least = total // HOT_SHARE + 1
    hot = table.where(F.col(weight) >= least).select(
        *[F.col(k).alias(f"_hot_{k}") for k in keys], F.struct(*values).alias("_hot"))
    cold = table.where(F.col(weight) < least).select(
        *[F.col(k).alias(f"_cold_{k}") for k in keys], F.lit(0).alias("_cold_lane"), F.struct(*values).alias("_cold"))
    on_hot = [F.col(k) == F.col(f"_hot_{k}") for k in keys]
    no_key = F.lit(False)
    for k in keys:
        no_key = no_key | F.col(k).isNull()
    loose = F.col("_hot").isNotNull() | no_key
    tagged = rows.join(F.broadcast(hot), on_hot, "left").withColumns({
        "_lane": F.when(loose, 1 + F.pmod(F.xxhash64(spread), F.lit(1 << 20))).otherwise(F.lit(0))})
    joined = tagged.join(cold, [F.col(k).eqNullSafe(F.col(f"_cold_{k}")) for k in keys]
                         + [F.col("_lane") == F.col("_cold_lane")], "left")
    if how == "inner":
        joined = joined.where("_hot is not null or _cold is not null")
    return joined.select(*rows.columns, *[F.coalesce(F.col(f"_hot.{v}"), F.col(f"_cold.{v}")).alias(v) for v in values])
