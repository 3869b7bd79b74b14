"""Predict employee attrition risk."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_prepend,
    array_repeat,
    col,
    concat,
    count,
    count_if,
    crc32,
    datediff,
    exp,
    last_day,
    lit,
    log,
    when,
    zip_with,
)

from shiftledger.functions.dates import date_literal, month_number, month_start
from shiftledger.functions.values import or_zero, worked
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.workspace import materialize

HORIZON_MONTHS = 3

# Lengths of the trailing windows over which signals are counted.
LOOKBACK_MONTHS = (1, 3, 12)

# Number of feature-hashing buckets for day-off type codes, so that every code contributes. The
# model learns which buckets represent leave.
MAX_CODE_SIGNALS = 32


def leaver_risk(
    spark: SparkSession, data_dir: str, month: date = date(2024, 2, 1)
) -> DataFrame:
    """Predict three-month attrition risk for employees seen in the last week of ``month``.

    Fits a logistic regression on lateness, absence and day-off types. Training uses only earlier
    months whose outcome was known by ``month``, so no later data leaks into the model.
    ``gone`` is the actual outcome.
    """
    attendances = Dataset(spark, data_dir).attendances
    as_of_month = date_literal(month.replace(day=1))
    samples = materialize(_cases(attendances).filter(col("month_start") <= as_of_month))
    training = samples.filter(add_months("month_start", HORIZON_MONTHS) <= as_of_month)
    scoring = samples.filter(col("month_start") == as_of_month)

    sample_count, leaver_count = training.agg(count("*"), count_if("gone")).first()
    if 0 < leaver_count < sample_count:
        labelled = training.withColumn("label", col("gone").cast("double"))
        risk = _predict_probability(
            LogisticRegression(regParam=0.05, tol=1e-4).fit(labelled)
        )
    else:
        risk = lit((leaver_count + 1) / (sample_count + 2))
    return scoring.select("employee_id", "gone", risk.alias("risk"))


def _predict_probability(model: LogisticRegressionModel) -> Column:
    """Return the model's predicted probability as a column expression over ``features``.

    The model references its session, which cannot be serialized to tasks once it has observed
    a write.
    """
    weights = lit(model.coefficients.toArray().tolist())
    terms = zip_with(
        vector_to_array(col("features")), weights, lambda x, weight: x * weight
    )
    logit = aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)
    return 1 / (1 + exp(-logit))


def _cases(attendances: DataFrame) -> DataFrame:
    """Build features and a label for each employee-month with a record in its last week."""
    has_absence = col("absence_minutes") > 0
    signals = {
        "late": has_absence & worked(),
        "absent": has_absence & (or_zero("working_minutes") == 0),
        **{f"code_{n}": col("code_sign") == n for n in range(MAX_CODE_SIGNALS)},
    }
    code_bucket = when(
        col("working_minutes") == 0, crc32("attendance_type_code") % MAX_CODE_SIGNALS
    )
    days = attendances.withColumn("code_sign", code_bucket)
    monthly_counts = days.groupBy("employee_id", month_start()).agg(
        F.max("attendance_date").alias("last_seen"),
        count_if(worked()).alias("worked"),
        *(count_if(signal).alias(name) for name, signal in signals.items()),
    )
    employee_window = Window.partitionBy("employee_id").orderBy("month_number")
    days_since_last_seen = datediff(last_day("month_start"), "last_seen")
    features = [array(days_since_last_seen.cast("double"))]
    for lookback in LOOKBACK_MONTHS:
        features.append(
            _rate_features(list(signals), employee_window.rangeBetween(1 - lookback, 0))
        )
    horizon_window = employee_window.rangeBetween(HORIZON_MONTHS, HORIZON_MONTHS)
    return (
        monthly_counts.withColumn("month_number", month_number("month_start"))
        .withColumns(
            {
                "features": array_to_vector(concat(*features)),
                "gone": count("*").over(horizon_window) == 0,
            }
        )
        .filter(days_since_last_seen < 7)
        .select("employee_id", "month_start", "features", "gone")
    )


def _rate_features(signal_names: list[str], window: WindowSpec) -> Column:
    """Return the log of days worked in ``window``, followed by each signal's rate per day worked."""
    # Additive smoothing: ten extra worked days prevent extreme rates for new employees.
    exposure = F.sum("worked").over(window) + 10
    counts = array(*(F.sum(name).over(window) for name in signal_names))
    rates = zip_with(
        counts, array_repeat(exposure, len(signal_names)), lambda n, days: n / days
    )
    return array_prepend(rates, log(exposure))
