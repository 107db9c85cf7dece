"""The stage log: every stage entry of an application with the stage that
follows it, the days spent and the five-day SLA flag.

An application is all ``applyfor`` rows with the same ``candidate_id`` and
``opening_id`` (NULL equal to NULL). Its rows are ordered by entry time, then
stage name, then note, so ties resolve the same way at any partitioning. The
following row's name and time become ``stage_out_name``/``stage_out_time``;
the stored ``next_stage_*`` columns are not used here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..context import SLA_SECONDS
from ..functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, elapsed_micros, whole_units

APPLICATION_KEYS = ("candidate_id", "opening_id")

LOG_COLUMNS = ("candidate_id", "opening_id", "stage_in_name", "stage_in_time",
               "stage_out_name", "stage_out_time", "note",
               "time_to_respond_minutes", "check_sla_on_time")


def stage_order(null_times_first: bool = False) -> list[Column]:
    """Order of rows within an application."""
    t = F.col("stage_in_time")
    return [t.asc_nulls_first() if null_times_first else t.asc_nulls_last(),
            F.col("stage_in_name").asc_nulls_last(),
            F.col("note").asc_nulls_last()]


def application_window(null_times_first: bool = False):
    return Window.partitionBy(*APPLICATION_KEYS).orderBy(*stage_order(null_times_first))


def with_next_stage_single_window(applyfor: DataFrame, null_times_first: bool = False,
                                  tie_breakers: tuple[str, ...] = (),
                                  carry: tuple[str, ...] = ()) -> DataFrame:
    """The following stage by one ``lead`` window over each whole application.

    One exchange, one sort and one window node, but each application is
    handled by a single task. ``tie_breakers`` extend the row order (NULL
    last); ``carry`` columns are passed through.
    """
    order = stage_order(null_times_first) + [F.col(c).asc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*APPLICATION_KEYS).orderBy(*order)
    return applyfor.select(
        "candidate_id", "opening_id", "stage_in_name", "stage_in_time",
        F.lead("stage_in_name").over(w).alias("stage_out_name"),
        F.lead("stage_in_time").over(w).alias("stage_out_time"),
        "note", F.lead(F.lit(True)).over(w).isNotNull().alias("followed"), *carry,
    )


# Entry-hour bucket given to rows without a time, so they sort last (or first).
_LAST_BUCKET = 2**62
_FIRST_BUCKET = -(2**62)


def _day_bucket(null_times_first: bool) -> Column:
    """Hours since 1970 of the entry time (field-wise, so zone-free): a bucket
    that follows the row order and splits even a burst of a few days."""
    t = F.col("stage_in_time")
    hours = F.unix_date(t.cast("date")).cast("long") * F.lit(24) + F.hour(t).cast("long")
    return F.coalesce(hours, F.lit(_FIRST_BUCKET if null_times_first else _LAST_BUCKET)).alias("_day")


def _null_safe_keys() -> list[Column]:
    """The application key as non-NULL columns (value or 0, plus a NULL flag),
    so that NULL candidates group together under plain equality and the
    window and the join below hash-partition on identical expressions."""
    out = []
    for k in APPLICATION_KEYS:
        out += [F.coalesce(F.col(k), F.lit(0)).alias(f"_{k}"), F.col(k).isNull().alias(f"_{k}_null")]
    return out


_KEY_COLUMNS = [f"_{k}{suffix}" for k in APPLICATION_KEYS for suffix in ("", "_null")]


def _next_stage_split_by_day(applyfor: DataFrame, null_times_first: bool = False,
                             tie_breakers: tuple[str, ...] = (),
                             carry: tuple[str, ...] = ()) -> DataFrame:
    """The following stage for applications too large for one task.

    The window runs per (application, entry hour) rather than per
    application, so an application with very many rows (all rows of an
    opening without a candidate id, say) is spread over as many tasks as it
    has active hours. Hours are contiguous ranges of the row order, so only
    the last row of each hour needs another value: the first row of the
    application's next active hour. The same window marks each hour's first
    row; a ``lead`` over those rows per application (at most one row per
    active hour) gives every hour its successor, and a left join on
    (application, hour) — one row per key on the narrow side — hands it to
    the hour's last row. The join reuses the window's partitioning, so only
    the narrow side is shuffled for it.
    """
    day = _day_bucket(null_times_first)
    extra = [c for c in dict.fromkeys((*tie_breakers, *carry))]
    base = applyfor.select(*_null_safe_keys(), *APPLICATION_KEYS, "stage_in_name", "stage_in_time",
                           "note", *extra, day)
    order = stage_order(null_times_first) + [F.col(c).asc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*_KEY_COLUMNS, "_day").orderBy(*order)
    windowed = base.select(
        "*",
        F.lead("stage_in_name").over(w).alias("_next_name"),
        F.lead("stage_in_time").over(w).alias("_next_time"),
        F.lead(F.lit(True)).over(w).isNull().alias("_last_of_day"),
        F.lag(F.lit(True)).over(w).isNull().alias("_first_of_day"))
    w_days = Window.partitionBy(*_KEY_COLUMNS).orderBy("_day")
    following = windowed.where(F.col("_first_of_day")).select(
        *_KEY_COLUMNS, "_day",
        F.lead("stage_in_name").over(w_days).alias("_day_next_name"),
        F.lead("stage_in_time").over(w_days).alias("_day_next_time"),
        F.lead(F.lit(True)).over(w_days).isNotNull().alias("_day_followed"))
    joined = windowed.join(following, [*_KEY_COLUMNS, "_day"], "left")
    last = F.col("_last_of_day")
    return joined.select(
        *APPLICATION_KEYS, "stage_in_name", "stage_in_time",
        F.when(last, F.col("_day_next_name")).otherwise(F.col("_next_name")).alias("stage_out_name"),
        F.when(last, F.col("_day_next_time")).otherwise(F.col("_next_time")).alias("stage_out_time"),
        "note", (~last | F.col("_day_followed")).alias("followed"), *carry,
    )


def with_next_stage(applyfor: DataFrame, null_times_first: bool = False,
                    tie_breakers: tuple[str, ...] = (),
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Project the log's input columns and add the following stage, and
    whether there is a following row at all (``followed``).

    An application of a known candidate has as many rows as that person has
    stages, so one ``lead`` window takes each whole. Rows without a candidate
    form one application per opening that grows with the table; they go
    through :func:`_next_stage_split_by_day`.
    """
    known = with_next_stage_single_window(
        applyfor.where(F.col("candidate_id").isNotNull()), null_times_first, tie_breakers, carry)
    return known.unionByName(_next_stage_split_by_day(
        applyfor.where(F.col("candidate_id").isNull()), null_times_first, tie_breakers, carry))


def add_durations(log: DataFrame, whole_days: bool = False,
                  sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Add days spent and the SLA flag to rows that carry ``stage_out_*``.

    Days are only given when both stage names are present; the flag only
    needs both times and is never NULL. ``whole_days`` selects whole days and
    a whole-second SLA test, both truncated toward zero.
    """
    gap = elapsed_micros("stage_in_time", "stage_out_time")
    if whole_days:
        days = whole_units(gap, MICROS_PER_DAY).cast("double")
        on_time = whole_units(gap, MICROS_PER_SECOND) <= F.lit(sla_seconds)
    else:
        days = gap / F.lit(float(MICROS_PER_DAY))
        on_time = gap <= F.lit(sla_seconds * MICROS_PER_SECOND)
    names_present = F.col("stage_in_name").isNotNull() & F.col("stage_out_name").isNotNull()
    return log.select(
        *[c for c in log.columns if c in LOG_COLUMNS[:7]],
        F.when(names_present, days).alias("time_to_respond_minutes"),
        F.coalesce(on_time, F.lit(False)).alias("check_sla_on_time"),
    )


def stage_log(applyfor: DataFrame, null_times_first: bool = False, whole_days: bool = False,
              sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """One row per ``applyfor`` row (repeats kept) with its following stage."""
    return add_durations(with_next_stage(applyfor, null_times_first), whole_days, sla_seconds)


def fact_candidate_log(applyfor: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Full-refresh stage log: exact fractional days (stored under the
    historical name ``time_to_respond_minutes``), NULL times ordered last."""
    return stage_log(applyfor, null_times_first=False, whole_days=False, sla_seconds=sla_seconds)


def fact_candidate_log_whole_days(applyfor: DataFrame, sla_seconds: int = SLA_SECONDS) -> DataFrame:
    """Append-path stage log: whole days, whole-second SLA test, NULL times first."""
    return stage_log(applyfor, null_times_first=True, whole_days=True, sla_seconds=sla_seconds)


def timed_transitions(log: DataFrame) -> DataFrame:
    """Log rows whose SLA flag is computable: both times present."""
    return log.where(F.col("stage_in_time").isNotNull() & F.col("stage_out_time").isNotNull())


def last_stage_per_application(applyfor: DataFrame, null_times_first: bool = False) -> DataFrame:
    """The final row of each application in the log's order.

    A grouped ``max_by`` rather than a window: partial aggregation collapses
    each application on the map side, so a very large application costs one
    row per map task in the shuffle.
    """
    t = F.col("stage_in_time")
    time_rank = (F.when(t.isNull(), F.lit(0 if null_times_first else 2)).otherwise(F.lit(1)))
    order_key = F.struct(
        time_rank.alias("r"), t.alias("t"),
        F.col("stage_in_name").isNull().alias("n0"), F.col("stage_in_name").alias("n"),
        F.col("note").isNull().alias("x0"), F.col("note").alias("x"))
    row = F.struct("stage_in_name", "stage_in_time", "note")
    return (applyfor.groupBy(*APPLICATION_KEYS)
            .agg(F.max_by(row, order_key).alias("last"))
            .select(*APPLICATION_KEYS, "last.stage_in_name", "last.stage_in_time", "last.note"))
