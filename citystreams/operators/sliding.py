"""Sliding time windows computed without copying rows into every window.

A window of ``size`` seconds that slides every ``slide`` seconds ends at
``e = m * slide`` and holds the inputs timed in ``[e - size, e)``.  The usual
``window(ts, size, slide)`` copies each input into ``size / slide`` windows:
300 copies for a 5-minute window on a 1-second slide.  Here instead:

1. Inputs are summed per key and slide bucket ``b = floor(t / slide)``
   (partial aggregation, so a sensor that sends a third of all messages is
   reduced map-side to one row per bucket).
2. Bucket ``b`` enters the windows ``m = b + 1`` and leaves after
   ``m = b + n`` (``n = size / slide``): one +sum event and one -sum event.
3. A running sum of the events per key, in time order, gives each window's
   total; consecutive events bound a range of windows with equal totals,
   which is exploded into one row per window.

Only the output is materialised.  Step 3 is partitioned by key *and* time
block (``block`` windows, each bucket copied into the at most
``1 + ceil(n / block)`` blocks its windows touch), so one key's long history
is spread over many tasks and every group holds at most ``2 * (block + n)``
events, however much data a key sends.

Steps 2 and 3 are ``step_sums``: a sum of step functions over integer
positions.  Its spans can also be used without exploding them; the air job
sums sensor-mean spans per station before it spreads station totals over
the seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS = 1_000_000


def bucket_index(ts: Column, slide_s, offset_us: int = 0) -> Column:
    """``floor((t + offset) / slide)`` in exact integer arithmetic.

    ``slide_s`` is a number of seconds or a column of them.
    """
    slide_us = (slide_s if isinstance(slide_s, Column) else F.lit(slide_s)).cast("bigint") * MICROS
    t = F.unix_micros(ts) + F.lit(offset_us)
    return ((t - F.pmod(t, slide_us)) / slide_us).cast("bigint")


def step_sums(rows: DataFrame, keys: list[str], lo: Column, hi: Column, measures: list[str],
              block: int = 3600, combine: bool = False) -> DataFrame:
    """Sum of step functions: each row adds its ``measures`` at every integer
    position in ``[lo, hi]``.

    Returns ``keys``, the summed ``measures`` and ``_from`` / ``_to``: maximal
    spans of positions with equal totals (spans where no row is active come
    back with zero totals; callers filter them).  Per key, rows enter and
    leave as +/- events and a running sum in position order gives the totals;
    the sum runs per key and block of ``block`` positions, so no group grows
    with the length of a key's history.  With ``combine`` the events are first
    summed per key, block and position (map-side partial aggregation), which
    bounds every group by ``2 * block`` rows however many rows a key has; use
    it when ``rows`` are not already one per key and position.
    """
    if block < 1:
        raise ValueError("block must be positive")
    blocks = rows.select(
        *keys, lo.alias("_lo"), hi.alias("_hi"), *measures,
        F.explode(F.sequence(F.floor(lo / block).cast("bigint"),
                             F.floor(hi / block).cast("bigint"))).alias("_blk"))
    start = F.col("_blk") * block
    end = start + block
    enter = F.struct(F.greatest(F.col("_lo"), start).alias("_at"), F.lit(1).alias("_sign"))
    leave = F.struct((F.col("_hi") + 1).alias("_at"), F.lit(-1).alias("_sign"))
    events = (blocks
              .select(*keys, "_blk", *measures,
                      F.inline(F.filter(F.array(enter, leave), lambda e: e["_at"] < end)))
              .select(*keys, "_blk", "_at",
                      *[(F.col(m) * F.col("_sign")).alias(m) for m in measures]))
    if combine:
        events = events.groupBy(*keys, "_blk", "_at").agg(*[F.sum(m).alias(m) for m in measures])
    order = Window.partitionBy(*keys, "_blk").orderBy("_at")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = events.select(
        *keys, "_at",
        F.coalesce(F.lead("_at").over(order), (F.col("_blk") + 1) * block).alias("_next"),
        *[F.sum(m).over(running).alias(m) for m in measures])
    # Ties on _at give empty spans (_next == _at) except for the last of them,
    # which carries the full running total.
    return (spans.where(F.col("_next") > F.col("_at"))
            .select(*keys, *measures, F.col("_at").alias("_from"), (F.col("_next") - 1).alias("_to")))


def explode_spans(spans: DataFrame, name: str = "_m") -> DataFrame:
    """One row per position of each ``[_from, _to]`` span."""
    cols = [c for c in spans.columns if c not in ("_from", "_to")]
    return spans.select(*cols, F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias(name))


def window_totals(buckets: DataFrame, keys: list[str], measures: list[str],
                  windows_per_span: int, block: int = 3600) -> DataFrame:
    """Totals of ``measures`` for every window that holds at least one bucket.

    ``buckets`` has ``keys``, ``_b`` (bucket index) and the summed measures;
    bucket ``b`` lies in the windows ``m = b + 1 .. b + n``.  Returns spans
    (``_from``, ``_to`` window indexes) of windows with equal totals.
    """
    n = windows_per_span
    if n < 1:
        raise ValueError("windows_per_span must be positive")
    return step_sums(buckets, keys, F.col("_b") + 1, F.col("_b") + n, measures, block)


def reading_buckets(readings: DataFrame, keys: list[str], slide: Column, ts_col: str = "arrival_ts",
                    value_col: str = "intensity") -> DataFrame:
    """Readings summed per key and slide bucket: ``_slide`` (seconds), ``_b``
    (bucket index), ``_sum``, ``_rows`` and ``_valued`` (rows with a value)."""
    return (readings
            .select(*keys, slide.cast("bigint").alias("_slide"),
                    bucket_index(F.col(ts_col), slide).alias("_b"), value_col)
            .groupBy(*keys, "_slide", "_b")
            .agg(F.sum(F.coalesce(F.col(value_col), F.lit(0))).cast("bigint").alias("_sum"),
                 F.count(F.lit(1)).alias("_rows"),
                 F.count(value_col).alias("_valued")))


def bucket_mean_spans(buckets: DataFrame, keys: list[str], size_s: int = 300, block: int = 3600) -> DataFrame:
    """Spans of window indexes with one integer mean, from ``reading_buckets``."""
    windows = F.lit(size_s).cast("bigint") / F.col("_slide")
    totals = step_sums(buckets, [*keys, "_slide"], F.col("_b") + 1, F.col("_b") + windows.cast("bigint"),
                       ["_sum", "_rows", "_valued"], block)
    return totals.where(F.col("_valued") > 0).select(
        *keys, "_slide", "_from", "_to", F.expr("_sum div _rows").cast("double").alias("mean"))


def integer_mean_spans(readings: DataFrame, keys: list[str], size_s: int = 300, slide_s=10,
                       block: int = 3600, ts_col: str = "arrival_ts",
                       value_col: str = "intensity") -> DataFrame:
    """Spans of window indexes (``_from``, ``_to``) with one integer mean.

    Window ``m`` ends at ``m * slide`` seconds; see ``sliding_integer_mean``.
    ``slide_s`` may be a column, so that feeds with different slides share
    one pass; the result then carries ``_slide`` (seconds) per row.
    """
    if not isinstance(slide_s, Column):
        if size_s % slide_s:
            raise ValueError("the window size must be a multiple of the slide")
        slide_s = F.lit(slide_s)
    return bucket_mean_spans(reading_buckets(readings, keys, slide_s, ts_col, value_col), keys, size_s, block)


def sliding_integer_mean(readings: DataFrame, keys: list[str], size_s: int = 300,
                         slide_s: int = 10, block: int = 3600,
                         ts_col: str = "arrival_ts", value_col: str = "intensity") -> DataFrame:
    """Per key and window end, ``sum(value) div count(*)`` as a double.

    Null values (blank readings) add 0 to the sum but count in the divisor; a
    window with no reading or only blanks gives no row.  The sum is 64-bit and
    the division truncates toward zero.  Returns ``keys``, ``window_end`` and
    ``mean``.
    """
    spans = integer_mean_spans(readings, keys, size_s, slide_s, block, ts_col, value_col)
    return explode_spans(spans).select(
        *keys, F.timestamp_micros(F.col("_m") * F.col("_slide") * MICROS).alias("window_end"), "mean")


def average_spans(buckets: DataFrame, keys: list[str], size_s: int, slide_s: int,
                  block: int = 3600) -> DataFrame:
    """Spans of windows with equal ``_total`` and ``_n`` from buckets with
    ``_b``, ``_total`` and ``_n``; window ``m`` ends at ``m * slide_s``."""
    return window_totals(buckets, keys, ["_total", "_n"], size_s // slide_s, block).where(F.col("_n") > 0)


def explode_averages(spans: DataFrame, keys: list[str], slide_s: int) -> DataFrame:
    """One row per window of ``average_spans``: keys, window_end, mean."""
    return explode_spans(spans).select(
        *keys,
        F.timestamp_micros(F.col("_m") * (slide_s * MICROS)).alias("window_end"),
        (F.col("_total") / F.col("_n")).alias("mean"))


def sliding_average(values: DataFrame, keys: list[str], size_s: int = 300, slide_s: int = 1,
                    block: int = 3600, ts_col: str = "window_end", value_col: str = "mean",
                    time_offset_us: int = -1) -> DataFrame:
    """Per key and window end, the floating-point average of the values.

    Each value is timed at ``ts_col + time_offset_us``: by default a window
    result is timed at its end minus one microsecond, so it falls into the
    windows ending at or after that end.  Returns ``keys``, ``window_end`` and
    ``mean``; windows without values give no row.
    """
    if size_s % slide_s:
        raise ValueError("the window size must be a multiple of the slide")
    buckets = (values
               .select(*keys, bucket_index(F.col(ts_col), slide_s, time_offset_us).alias("_b"), value_col)
               .groupBy(*keys, "_b")
               .agg(F.sum(F.col(value_col).cast("double")).alias("_total"),
                    F.count(value_col).alias("_n")))
    return explode_averages(average_spans(buckets, keys, size_s, slide_s, block), keys, slide_s)
