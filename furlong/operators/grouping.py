"""Per-group analytics that stay parallel when one group is huge.

Race-level windows (min/max scaling, ranking) are ordinary Spark windows for
ordinary races: one hash shuffle on the race key, and both windows share it.
A single "race" can however hold a large share of all rows (a bulk upload of
many races without keys). A window puts a whole group in one task, so such
hot groups take another route:

* Their keys are found with one aggregate (partial counts are combined
  map-side). At most ``rows / threshold`` groups can exceed the threshold, so
  the list is small by construction and is broadcast.
* Extremes come from a grouped aggregate joined back by broadcast.
* Row numbers come from a range-partitioned sort that splits the hot group
  over many tasks: a row's place within its sorted task and the sizes of the
  slices before it (one row per group and task, broadcast) make its number. The
  rows are shuffled once.

Jobs of several per-group steps split their rows once: ``per_group`` runs all
steps on the ordinary groups and on the oversized ones, and unites the results.

The threshold is the session setting ``furlong.hotGroupRows``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furlong.session import materialize

HOT_ROWS_CONF = "furlong.hotGroupRows"
DEFAULT_HOT_ROWS = 2_000_000


class HotGroups:
    """Keys of the groups too large for a single window task.

    ``only`` says that the rows at hand are all of such groups.
    """

    def __init__(self, keys: Sequence[str], rows: list, only: bool = False):
        self.keys = list(keys)
        self.rows = rows
        self.only = only

    def __bool__(self) -> bool:
        return bool(self.rows)

    def frame(self, like: DataFrame) -> DataFrame:
        schema = like.select(*self.keys).schema
        return like.sparkSession.createDataFrame(self.rows, schema)


def hot_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))


def find_hot_groups(df: DataFrame, keys: Sequence[str],
                    threshold: int | None = None) -> HotGroups:
    """Groups with more than ``threshold`` rows (at most one per ``threshold`` rows of input)."""
    threshold = hot_threshold(df) if threshold is None else threshold
    rows = (df.groupBy(*keys).count()
            .filter(F.col("count") > threshold)
            .select(*keys)
            .collect())
    return HotGroups(keys, [tuple(r) for r in rows])


def split_hot(df: DataFrame, hot: HotGroups) -> tuple[DataFrame | None, DataFrame | None]:
    """Rows of ordinary groups, and rows of hot groups (None where there are none)."""
    if not hot:
        return df, None
    if hot.only:
        return None, df
    keys_df = F.broadcast(hot.frame(df))
    return (df.join(keys_df, hot.keys, "left_anti"),
            df.join(keys_df, hot.keys, "left_semi"))


def per_group(df: DataFrame, keys: Sequence[str], hot: HotGroups | None,
              steps: Callable[[DataFrame, HotGroups], DataFrame]) -> DataFrame:
    """Run ``steps(rows, hot)`` on the ordinary and on the oversized groups, splitting the rows once."""
    hot = hot if hot is not None else find_hot_groups(df, keys)
    if not hot or hot.only:
        return steps(df, hot)
    normal, large = split_hot(df, hot)
    return steps(normal, HotGroups(keys, [])).unionByName(steps(large, HotGroups(keys, hot.rows, only=True)))


def _united(parts: list[DataFrame | None]) -> DataFrame:
    first, *more = [p for p in parts if p is not None]
    return first.unionByName(more[0]) if more else first


# monotonically_increasing_id() holds the task above these bits and the row's place in the task below them.
_PLACE_BITS = 33


def sorted_slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Rows sorted by keys and order over all tasks, with their task (``_slice``) and place in it (``_place``)."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [*[F.col(k).asc() for k in keys], *order]
    return (df.repartitionByRange(parts, *by).sortWithinPartitions(*by)
            .withColumn("_place", F.monotonically_increasing_id())
            .withColumns({"_slice": F.shiftright("_place", _PLACE_BITS),
                          "_place": F.col("_place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1))}))


def _hot_row_number(df: DataFrame, keys: list[str], order: list[Column],
                    out: str, out_type: str = "int") -> DataFrame:
    # Range bounds come from a sample, so a recomputed range shuffle may cut
    # the slices elsewhere. Writing the sorted slices once to the shared
    # checkpoint folder fixes them for both uses below and for lost executors.
    rows = materialize(sorted_slices(df, keys, order))
    sizes = rows.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_place").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per (hot group, slice): bounded by hot groups x partitions.
    offsets = sizes.select(*[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_slice").alias("_key_slice"),
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    same = F.col("_slice") == F.col("_key_slice")
    for k in keys:      # a missing key is a group too
        same = same & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return (rows.join(F.broadcast(offsets), same)
            .withColumn(out, (F.col("_place") + F.col("_offset")).cast(out_type))
            .drop("_slice", "_place", "_offset", "_key_slice", *[f"_key_{k}" for k in keys]))


def with_group_stats(df: DataFrame, keys: Sequence[str], aggs: dict[str, Column],
                     hot: HotGroups | None = None) -> DataFrame:
    """Add group aggregates (such as ``F.min(c)`` or ``F.count(F.lit(1))``) to every row."""
    keys = list(keys)
    hot = hot if hot is not None else find_hot_groups(df, keys)
    normal, hot_rows = split_hot(df, hot)
    w = Window.partitionBy(*keys)
    if normal is not None:
        normal = normal.withColumns({name: agg.over(w) for name, agg in aggs.items()})
    if hot_rows is not None:
        stats = hot_rows.groupBy(*keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
        # One row per hot group: bounded by the hot-group list.
        hot_rows = hot_rows.join(F.broadcast(stats), keys)
    return _united([normal, hot_rows])


def with_extremes(df: DataFrame, keys: Sequence[str], value: str, lo: str, hi: str,
                  hot: HotGroups | None = None) -> DataFrame:
    """Add the group minimum and maximum of ``value`` to every row."""
    return with_group_stats(df, keys, {lo: F.min(value), hi: F.max(value)}, hot)


def with_row_number(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    out: str, hot: HotGroups | None = None) -> DataFrame:
    """Number each group's rows 1..n in ``order`` (which must be a total order)."""
    keys, order = list(keys), list(order)
    hot = hot if hot is not None else find_hot_groups(df, keys)
    normal, hot_rows = split_hot(df, hot)
    if normal is not None:
        normal = normal.withColumn(out, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    if hot_rows is not None:
        hot_rows = _hot_row_number(hot_rows, keys, order, out)
    return _united([normal, hot_rows])


def min_max_scale(value: str, lo: str, hi: str, constant: Column) -> Column:
    """``(v - lo) / (hi - lo)``, or ``constant`` when the group is constant."""
    return (F.when(F.col(hi) == F.col(lo), constant)
            .otherwise((F.col(value) - F.col(lo)) / (F.col(hi) - F.col(lo))))


def global_row_number(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Number all rows 1..n in ``order`` with one shuffle and without gathering them in one task."""
    return _hot_row_number(df, [], list(order), out, "long")
