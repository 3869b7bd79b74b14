"""Score and rank incoming attendance lines that are well-formed but anomalous."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    get,
    greatest,
    lit,
    percentile_approx,
    struct,
    when,
)

from shiftledger.functions.values import clamp_non_negative, or_zero
from shiftledger.operators.detail import daily_detail, with_minutes
from shiftledger.operators.parse import with_clock_minutes
from shiftledger.operators.ranking import with_prefix_sum
from shiftledger.operators.skew import salted_lookup, broadcast_or_salted_lookup
from shiftledger.plans.archive import Archive
from shiftledger.schemas import (
    ATTENDANCE_FEED,
    CLOCK_FIELDS,
    CLOCKED_TIMES,
    DAY_KEY,
    LINE_KEY,
    PLANNED_TIMES,
)
from shiftledger.sources.workspace import materialize

# Fraction of days in each tail outside an employee's baseline range.
TAIL_FRACTION = 0.02

# Employees with fewer days of history than this fall back to the company-wide baseline.
MIN_EMPLOYEE_DAYS = 20

# Minimum baseline width, so small deviations by very punctual employees do not score highly.
MIN_RANGE_MINUTES = 60

# Corrections normally arrive within this many days.
USUAL_DELAY_DAYS = 120

_PERCENTILE_ACCURACY = 1000


def attendance_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each accepted attendance line by its deviation from the employee's baseline.

    Baseline ranges are computed per employee and measure from the stored history. ``score`` is the
    line's largest distance outside a range, divided by that range's width, so 0 means every measure
    is in range. ``signal`` names that measure, alongside the ``observed`` value and the range.
    ``review_rank`` is 1 for the most anomalous line; ties share a rank.
    """
    archive = Archive(spark, data_dir)
    measures = _measures()
    detail = daily_detail(*archive.daily_tables())
    history = with_minutes(
        with_minutes(detail, CLOCKED_TIMES), PLANNED_TIMES, "planned_"
    )
    baselines = materialize(
        history.groupBy("employee_id").agg(
            *(
                _baseline_range(value).alias(f"usual_{name}")
                for name, value in measures.items()
            )
        )
    )
    lines = materialize(_with_measures(archive.accepted(ATTENDANCE_FEED), measures))

    ranges = _with_company_fallback(baselines, list(measures))
    ranges["delay_days"] = lit([0, USUAL_DELAY_DAYS]).cast("array<bigint>")
    max_deviation = greatest(
        *(_deviation(name, baseline) for name, baseline in ranges.items())
    )
    score = F.round("worst.distance", 2)
    scored = (
        salted_lookup(lines, baselines, ["employee_id"], list(LINE_KEY))
        .withColumn("worst", max_deviation)
        .withColumns({"score": score, "cause": when(score > 0, col("worst"))})
        .select(*LINE_KEY, *DAY_KEY, "score", "cause.*")
        .drop("distance")
    )
    return _with_rank(materialize(scored))


def _measures() -> dict[str, Column]:
    """Return the measures to compare, in minutes. All are null on days without work."""
    start = col("start").cast("bigint")
    end = col("end")
    measures = {
        "worked": col("working_minutes"),
        "overtime": col("over_time_minutes"),
        "late_night": col("midnight_working_minutes"),
        "absent": col("absence_minutes"),
        "clock_in": start,
        "clock_out": end,
        "start_offset": start - col("planned_start"),
        "unaccounted": end - start - col("breaking_minutes") - col("working_minutes"),
    }
    is_day_off = (or_zero("working_minutes") == 0) & (or_zero("over_time_minutes") == 0)
    has_work = ~is_day_off | (start.isNotNull() & end.isNotNull())
    return {
        name: when(has_work, value.cast("bigint")) for name, value in measures.items()
    }


def _with_measures(lines: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Compute the measures for each line.

    Clock-in and clock-out are skipped when a planned time exists, since unusual hours are not
    anomalous if they were scheduled.
    """
    parsed_lines = with_clock_minutes(lines).withColumnsRenamed(
        dict(zip(CLOCK_FIELDS, ("planned_start", "planned_end", "start", "end")))
    )
    line_measures = measures | {
        "clock_in": when(col("planned_start").isNull(), measures["clock_in"]),
        "clock_out": when(col("planned_end").isNull(), measures["clock_out"]),
        "delay_days": datediff(col("received_at").cast("date"), "attendance_date"),
    }
    return parsed_lines.select(
        *LINE_KEY,
        *DAY_KEY,
        *(value.alias(name) for name, value in line_measures.items()),
    )


def _baseline_range(value: Column) -> Column:
    bounds = percentile_approx(
        value, [TAIL_FRACTION, 1 - TAIL_FRACTION], _PERCENTILE_ACCURACY
    )
    return when(count(value) >= MIN_EMPLOYEE_DAYS, bounds)


def _with_company_fallback(
    baselines: DataFrame, measure_names: list[str]
) -> dict[str, Column]:
    """Return the employee's baseline range per measure, falling back to a company-wide range.

    The company-wide range covers nearly every employee's range.
    """

    def company_bound(name: str, index: int, quantile: float) -> Column:
        return percentile_approx(
            col(f"usual_{name}")[index], quantile, _PERCENTILE_ACCURACY
        )

    ranges = (
        array(
            company_bound(name, 0, TAIL_FRACTION),
            company_bound(name, 1, 1 - TAIL_FRACTION),
        )
        for name in measure_names
    )
    company_ranges = baselines.agg(*ranges).first()
    return {
        name: coalesce(f"usual_{name}", lit(bounds).cast("array<bigint>"))
        for name, bounds in zip(measure_names, company_ranges)
    }


def _deviation(name: str, baseline: Column) -> Column:
    value = col(name).cast("bigint")
    low = get(baseline, 0)
    high = get(baseline, 1)
    distance = clamp_non_negative(greatest(low - value, value - high))
    return struct(
        (distance / greatest(high - low, lit(MIN_RANGE_MINUTES))).alias("distance"),
        lit(name).alias("signal"),
        value.alias("observed"),
        low.alias("usual_low"),
        high.alias("usual_high"),
    )


def _with_rank(scored: DataFrame) -> DataFrame:
    """Add ``review_rank`` using a prefix sum of the row counts per score, highest score first."""
    counts = materialize(scored.groupBy("score").count())
    ranks = with_prefix_sum(counts, "higher", col("count"), [desc("score")])
    ranks = materialize(ranks.select("score", (col("higher") + 1).alias("review_rank")))
    return broadcast_or_salted_lookup(scored, ranks, ["score"], LINE_KEY).select(
        *scored.columns, "review_rank"
    )
