"""Ordered statistics inside groups without sending a whole group to one task.

A window ``partitionBy(group).orderBy(value)`` sorts each group in a single task.
When one group holds a large share of the rows (a big country, the guest
customer) that task becomes the bottleneck of the job. The helpers here compute
the same prefix sums with a range shuffle instead:

1. ``repartitionByRange`` on (group, order) cuts the sorted sequence into
   contiguous slices of bounded size, so a hot group spans several partitions;
2. a window over (slice, group) gives running sums inside each slice;
3. each slice's per-group totals (at most one row per slice and group) are summed
   over the earlier slices to give the offset that carries the running sum across
   slice borders.

The sliced rows are checkpointed once (to the shared checkpoint folder), which
fixes the slice ids for both uses and cuts the lineage.

Only the groups that cross a slice border get a non-zero offset, so the offset
table has fewer rows than there are slices and is safe to broadcast whatever the
data size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leakguard.session import ensure_checkpoint_dir

_SLICE = "_slice"


def _slices(spark: SparkSession) -> int:
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)


def prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    measures: dict[str, Column],
    inclusive: bool = True,
    num_slices: int | None = None,
) -> DataFrame:
    """Append running sums of ``measures`` within each group, in ``order_cols`` order.

    ``order_cols`` are sort expressions (e.g. ``F.col('t').asc_nulls_first()``).
    Rows tied on every order column are taken one at a time in an arbitrary order.
    For each measure name ``m`` the output gains ``m`` (the running sum including
    the current row when ``inclusive``, else over the earlier rows only) and
    ``m + '_seen'``, the running number of non-NULL values, so callers can tell an
    empty sum (NULL) from a zero one.
    """
    spark = df.sparkSession
    n = num_slices or _slices(spark)
    group_sort = [F.col(c).asc_nulls_first() for c in group_cols]
    # The sliced rows are read twice below (running sums and slice offsets). They are
    # checkpointed so both reads see the same slice ids: a recomputed range shuffle
    # could sample different boundaries from differently ordered input.
    ensure_checkpoint_dir(spark)
    sliced = df.repartitionByRange(n, *group_sort, *order_cols).withColumn(_SLICE, F.spark_partition_id()).checkpoint()

    frame_end = Window.currentRow if inclusive else -1
    in_slice = Window.partitionBy(_SLICE, *group_cols).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    whole_slice = Window.partitionBy(_SLICE, *group_cols)
    local = sliced
    for name, expr in measures.items():
        local = (
            local.withColumn(f"_v_{name}", expr)
            .withColumn(f"_loc_{name}", F.sum(f"_v_{name}").over(in_slice))
            .withColumn(f"_locn_{name}", F.count(f"_v_{name}").over(in_slice))
            .withColumn(f"_tot_{name}", F.sum(f"_v_{name}").over(whole_slice))
            .withColumn(f"_totn_{name}", F.count(f"_v_{name}").over(whole_slice))
        )

    # Per (group, slice) totals; the offset of a slice is the sum over earlier slices.
    totals = local.groupBy(*group_cols, _SLICE).agg(
        *[F.first(f"_tot_{m}").alias(f"_tot_{m}") for m in measures],
        *[F.first(f"_totn_{m}").alias(f"_totn_{m}") for m in measures],
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols,
        _SLICE,
        *[F.sum(f"_tot_{m}").over(earlier).alias(f"_off_{m}") for m in measures],
        *[F.coalesce(F.sum(f"_totn_{m}").over(earlier), F.lit(0)).alias(f"_offn_{m}") for m in measures],
    ).filter(F.greatest(*[F.col(f"_offn_{m}") for m in measures], F.lit(0)) > 0)

    # Group keys compare null-safe, so a NULL group finds its offsets too.
    cond = [local[c].eqNullSafe(offsets[c]) for c in group_cols] + [local[_SLICE] == offsets[_SLICE]]
    joined = local.join(F.broadcast(offsets), on=cond, how="left").select(
        local["*"], *[offsets[f"_off_{m}"] for m in measures], *[offsets[f"_offn_{m}"] for m in measures]
    )

    out = joined
    for m in measures:
        seen = F.coalesce(F.col(f"_offn_{m}"), F.lit(0)) + F.coalesce(F.col(f"_locn_{m}"), F.lit(0))
        total = F.coalesce(F.col(f"_off_{m}"), F.lit(0)) + F.coalesce(F.col(f"_loc_{m}"), F.lit(0))
        out = out.withColumn(f"{m}_seen", seen).withColumn(m, F.when(seen > 0, total))
    helper = [c for c in out.columns if c.startswith(("_v_", "_loc_", "_locn_", "_tot_", "_totn_", "_off_", "_offn_"))]
    return out.drop(*helper, _SLICE)


def rank_in_group(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Rank statistics of ``value_col`` inside each group, computed on distinct values.

    Appends, per row:

    * ``group_rows``: rows in the group;
    * ``rank_desc``: 1 + rows with a strictly greater value, NULL values last
      (ties share a rank and gaps follow, like SQL ``rank()`` on a descending order);
    * ``rank_asc``: 1 + rows with a strictly smaller value, NULL values counting
      as the smallest.

    Equal values are first counted, so that each is ranked once. Counts of whole units
    (dollars) then place each unit within its group, and a value is ranked only among those
    of its own unit. So no task holds more of a group than one row for each unit.
    """
    keys = [*group_cols, value_col]
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_unit", F.floor(value_col))
    units = counted.groupBy(*group_cols, "_unit").agg(F.sum("_n").alias("_in_unit"))
    group = Window.partitionBy(*group_cols)
    before = (Window.unboundedPreceding, -1)
    lower_units = group.orderBy(F.col("_unit").asc_nulls_first()).rowsBetween(*before)
    placed = units.select(
        *group_cols,
        "_unit",
        F.coalesce(F.sum("_in_unit").over(lower_units), F.lit(0)).alias("_below"),
        F.sum("_in_unit").over(group).alias("group_rows"),
    )
    in_unit = Window.partitionBy(*group_cols, "_unit").orderBy(F.col(value_col).asc_nulls_first()).rowsBetween(*before)
    inside = counted.withColumn("_inside", F.coalesce(F.sum("_n").over(in_unit), F.lit(0)))
    smaller = F.col("_below") + F.col("_inside")
    stats = inside.join(placed, on=[inside[c].eqNullSafe(placed[c]) for c in (*group_cols, "_unit")]).select(
        *[inside[c] for c in keys],
        "group_rows",
        (F.col("group_rows") - smaller - F.col("_n") + 1).alias("rank_desc"),
        (smaller + 1).alias("rank_asc"),
    )
    return df.join(stats, on=[df[c].eqNullSafe(stats[c]) for c in keys]).select(
        df["*"], stats["group_rows"], stats["rank_desc"], stats["rank_asc"]
    )
