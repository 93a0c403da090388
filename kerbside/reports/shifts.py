"""Reports on the shift forms: shift times, services delivered, and where people are turned away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.times import HOUR, as_timestamp
from kerbside.operators.columns import unpivot_columns, union_all
from kerbside.operators.correlation import pearson_matrix, spearman
from kerbside.operators.ordered import get_top_n_rows
from kerbside.operators.profiling import compute_cumulative_counts
from kerbside.operators.shifts import (
    get_cleaned_forms,
    with_report_day,
    with_shift_seconds,
    filter_valid_shifts,
)
from kerbside.sources.layouts import SERVICE_COUNTS, SHIFT_NUMERIC_COLUMNS, STAFFING
from kerbside.sources.tables import read_table

CONVERSATION_COUNTS = tuple(
    name for name in SERVICE_COUNTS if name.endswith("_conversations")
)

_PREVIEW_COLUMNS = (
    "received_at",
    "shift_report_id",
    "shift_report_date",
    "site",
    "turned_away",
)

_DAYS_PER_YEAR = 365.25


def _read_shift_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shift_reports")


def _with_month(reports: DataFrame) -> DataFrame:
    dated_reports = with_report_day(reports).filter("report_day IS NOT NULL")
    return dated_reports.withColumn("month_start", F.trunc("report_day", "month"))


def shift_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report with its reconstructed start and end timestamps and whether they are in order.

    ``times_consistent`` is false if the form was filed before the shift ended, which puts the end on the previous day.
    """
    return with_shift_seconds(_read_shift_reports(spark, data_dir)).select(
        "shift_report_id",
        as_timestamp("report_at").alias("report_time"),
        as_timestamp("start_at").alias("start_time_converted"),
        as_timestamp("end_at").alias("end_time_converted"),
        F.expr("end_at >= start_at AS times_consistent"),
    )


def preview_shift_reports(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most recently received reports in a deterministic order."""
    order_by = [F.desc_nulls_last(column) for column in _PREVIEW_COLUMNS]
    return get_top_n_rows(
        _read_shift_reports(spark, data_dir).select(*_PREVIEW_COLUMNS),
        order_by,
        limit,
        "row_no",
    )


def shift_measure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency distribution of each service count and the rating, with shares and cumulative shares."""
    long_df = unpivot_columns(
        _read_shift_reports(spark, data_dir),
        [],
        [*SERVICE_COUNTS, "shift_rating"],
        "measure",
        "measure_value",
    )
    return compute_cumulative_counts(long_df, ["measure"], "measure_value").selectExpr(
        "measure",
        "measure_value",
        "row_count",
        "row_count / row_count_overall AS share",
        "row_count_so_far / row_count_overall AS cumulative_share",
    )


def shift_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct reports and distinct sites by filing day, week and month. Undated rows get a null period."""
    periods = with_report_day(_read_shift_reports(spark, data_dir)).selectExpr(
        "shift_report_id",
        "site",
        """stack(3, 'day', report_day, 'week', trunc(report_day, 'week'), 'month', trunc(report_day, 'month'))
           AS (grain, period_start)""",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("shift_report_id").alias("report_count"),
        F.count_distinct("site").alias("site_count"),
    )


def turned_away_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate people turned away by site, then roll up to city and grand totals.

    ``scope`` distinguishes rollup rows from groups whose city or site is null.
    """
    site_totals = (
        _read_shift_reports(spark, data_dir)
        .groupBy("city", "site")
        .agg(
            F.count("*").alias("report_count"),
            F.expr("count_if(turned_away > 0) AS affected_reports"),
            F.sum("turned_away").alias("total_turned_away"),
            F.count("turned_away").alias("answered"),
        )
    )
    agg_exprs = [F.sum(name).alias(name) for name in site_totals.columns[2:]]
    rollup_levels = [
        site_totals.selectExpr("'site' AS scope", "*"),
        site_totals.groupBy("city")
        .agg(*agg_exprs)
        .selectExpr("'city' AS scope", "null AS site", "*"),
        site_totals.agg(*agg_exprs).selectExpr(
            "'all' AS scope", "null AS city", "null AS site", "*"
        ),
    ]
    totals = union_all(rollup_levels).fillna(0, ["report_count", "affected_reports"])
    return totals.selectExpr(
        "* EXCEPT (answered)",
        "try_divide(total_turned_away, answered) AS mean_turned_away",
    )


def turned_away_hotspots(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sites by people turned away per city and month, with their share of the city total.

    Spark applies the rank limit in each task before the shuffle, so a large city is not ranked in a single task.
    """
    group_keys = ["city", "month_start"]
    reports = _read_shift_reports(spark, data_dir).filter(
        "city IS NOT NULL AND site IS NOT NULL AND turned_away > 0"
    )
    site_totals = (
        _with_month(reports)
        .groupBy(*group_keys, "site")
        .agg(F.sum("turned_away").alias("total_turned_away"))
    )
    city_totals = site_totals.groupBy(*group_keys).agg(
        F.sum("total_turned_away").alias("city_total")
    )
    rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy(F.desc("total_turned_away"), "site")
    )
    return (
        site_totals.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(city_totals, group_keys)
        .selectExpr(
            *group_keys,
            "place",
            "site",
            "total_turned_away",
            "total_turned_away / city_total AS city_share",
        )
    )


def turned_away_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of people turned away per shift and its linear trend, by city and by site.

    A single bad value would distort a trend, so only each form's latest version is used and placeholders are excluded.
    """
    forms = with_report_day(
        get_cleaned_forms(_read_shift_reports(spark, data_dir), "city")
    )
    slope = F.regr_slope("turned_away", F.unix_date("report_day")) * _DAYS_PER_YEAR
    return (
        forms.dropna(subset=["report_day", "turned_away"])
        .groupingSets([["city"], ["city", "site"]], "city", "site")
        .agg(
            F.expr("if(grouping(site) = 1, 'city', 'site') AS scope"),
            F.count("*").alias("form_count"),
            F.avg("turned_away").alias("mean_turned_away"),
            F.when(F.min("report_day") < F.max("report_day"), slope).alias(
                "change_per_year"
            ),
        )
        .select(
            "scope", "city", "site", "form_count", "mean_turned_away", "change_per_year"
        )
    )


def monthly_service_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each service count by city and filing month, with the month-over-month change.

    The change is null if the previous calendar month has no data.
    """
    agg_exprs = [
        F.expr(f"struct(count({name}) AS report_count, sum({name}) AS total) AS {name}")
        for name in SERVICE_COUNTS
    ]
    monthly_df = (
        _with_month(_read_shift_reports(spark, data_dir))
        .groupBy("city", "month_start")
        .agg(*agg_exprs)
    )
    totals = (
        unpivot_columns(
            monthly_df, ["city", "month_start"], SERVICE_COUNTS, "measure", "sums"
        )
        .select("city", "month_start", "measure", "sums.*")
        .filter("report_count > 0")
    )
    window = Window.partitionBy("city", "measure").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return totals.withColumn(
        "total_change",
        F.when(is_consecutive, F.col("total") - F.lag("total").over(window)),
    )


def staffing_and_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate conversations, people turned away and ratings by staffing level, for capacity planning."""
    conversations_sql = (
        "sum("
        + " + ".join(f"coalesce({name}, 0L)" for name in CONVERSATION_COUNTS)
        + ")"
    )
    workers_sql = "sum(bigint(staff_count) + volunteer_count)"
    return (
        _read_shift_reports(spark, data_dir)
        .filter("staff_count >= 0 AND volunteer_count >= 0")
        .groupBy(*STAFFING)
        .agg(
            F.count("*").alias("report_count"),
            F.expr(f"{conversations_sql} AS conversations"),
            F.expr(
                f"try_divide({conversations_sql}, {workers_sql}) AS conversations_per_worker"
            ),
            F.avg("turned_away").alias("mean_turned_away"),
            F.avg("shift_rating").alias("mean_rating"),
        )
    )


def shift_demand_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shift hours and people turned away per hour, by city, start weekday and start hour."""
    shifts = filter_valid_shifts(_read_shift_reports(spark, data_dir)).withColumn(
        "started", as_timestamp("start_at")
    )
    return (
        shifts.groupBy(
            "city",
            F.expr("weekday(started) + 1 AS start_weekday"),
            F.expr("hour(started) AS start_hour"),
        )
        .agg(
            F.count("*").alias("report_count"),
            F.expr(f"sum(end_at - start_at) / {HOUR} AS shift_hours"),
            F.expr("sum(coalesce(patient_conversations, 0)) AS conversations"),
            F.expr("sum(coalesce(turned_away, 0)) AS total_turned_away"),
        )
        .selectExpr("*", "total_turned_away / shift_hours AS turned_away_per_hour")
    )


def shift_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among shift staffing, service counts and rating on pairwise-complete rows.

    Placeholders would dominate a coefficient, so they are treated as null. Only each form's latest version is used.
    """
    return pearson_matrix(
        get_cleaned_forms(_read_shift_reports(spark, data_dir), *SHIFT_NUMERIC_COLUMNS),
        SHIFT_NUMERIC_COLUMNS,
    )


def turned_away_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation, which is robust to outliers, of ``turned_away`` with each other measure."""
    measures = [name for name in SHIFT_NUMERIC_COLUMNS if name != "turned_away"]
    return spearman(_read_shift_reports(spark, data_dir), measures, "turned_away")
