"""Dashboard metrics computed as streaming aggregations over the service log.

Each job takes the log as a stream, maintains its result in an output table in ``target`` and returns that table.
By default there is no watermark, so late rows always count and the state holds one small row per pod and minute.
Setting ``lateness``, e.g. to ``"1 day"``, adds a watermark that lets Spark evict older windows and drop later rows.
"""

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.numbers import finite_or_null, is_finite
from shelfrank.functions.times import MINUTE, period_start
from shelfrank.session import clone_session
from shelfrank.streaming.output_table import keep_aggregate

WINDOW_SECONDS = 300
SLIDE_SECONDS = 60

# Minimum success rates for the yellow and green dashboard bands. Anything lower is red.
YELLOW_THRESHOLD = 0.7
GREEN_THRESHOLD = 0.9

# Upper bounds of the latency histogram in seconds, matching the default buckets of common metrics clients.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)

LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Regardless of traffic, partial aggregation leaves only one row per pod and window to store.
NUM_STATE_STORES = 4


def create_dashboard_session(
    spark: SparkSession, num_state_stores: int = NUM_STATE_STORES
) -> SparkSession:
    """Create a session for reading the log. Every micro-batch commits one state store per shuffle partition."""
    return clone_session(spark, {"spark.sql.shuffle.partitions": str(num_state_stores)})


def _filter_requests(log: DataFrame) -> DataFrame:
    return log.filter(F.col("kind") == "request")


def _group_by_sliding_window(
    df: DataFrame, lateness: str | None, *keys: str
) -> GroupedData:
    if lateness:
        df = df.withWatermark("logged_at", lateness)
    return df.groupBy(
        *keys,
        F.window("logged_at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds"),
    )


def _with_window_start(windowed: DataFrame) -> DataFrame:
    return windowed.withColumn("window", F.col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def track_request_rate(
    log: DataFrame, target: str, every: str | None = None, lateness: str | None = None
) -> DataFrame:
    """Track requests per second and mean finite latency per pod over five-minute sliding windows."""
    rates = _group_by_sliding_window(_filter_requests(log), lateness, "pod").agg(
        F.count("*").alias("requests"),
        (F.count("*") / WINDOW_SECONDS).alias("requests_per_second"),
        F.avg(finite_or_null("latency_seconds")).alias("mean_latency_seconds"),
    )
    return keep_aggregate(
        _with_window_start(rates),
        ["pod", "window_start"],
        target,
        "request_rate",
        every,
    )


def track_success_rate(
    log: DataFrame, target: str, every: str | None = None, lateness: str | None = None
) -> DataFrame:
    """Track the request success rate and its alert band over five-minute sliding windows."""
    successes = F.count_if(F.col("status") == "success")
    rate = successes / F.count("*")
    rates = _group_by_sliding_window(_filter_requests(log), lateness).agg(
        F.count("*").alias("requests"),
        successes.alias("successes"),
        rate.alias("success_rate"),
        F.when(rate >= GREEN_THRESHOLD, "green")
        .when(rate >= YELLOW_THRESHOLD, "yellow")
        .otherwise("red")
        .alias("band"),
    )
    return keep_aggregate(
        _with_window_start(rates), ["window_start"], target, "success_rate", every
    )


def track_latency_percentiles(
    log: DataFrame,
    target: str,
    every: str | None = None,
    lateness: str | None = None,
    accuracy: int = 1000,
) -> DataFrame:
    """Track latency percentiles over five-minute sliding windows, with a rank error of at most 1 / ``accuracy``."""
    sketch = F.percentile_approx(
        "latency_seconds", list(LATENCY_PERCENTILES.values()), accuracy
    )
    percentiles = _group_by_sliding_window(
        _filter_requests(log).filter(is_finite("latency_seconds")), lateness
    ).agg(
        F.count("*").alias("requests"),
        *[sketch[index].alias(name) for index, name in enumerate(LATENCY_PERCENTILES)],
    )
    return keep_aggregate(
        _with_window_start(percentiles),
        ["window_start"],
        target,
        "latency_percentiles",
        every,
    )


def track_latency_histogram(
    log: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Track a cumulative histogram and the sum of finite latencies for each pod."""
    latency = F.col("latency_seconds")
    counts = {str(bound): F.count_if(latency <= bound) for bound in LATENCY_BOUNDS} | {
        "+Inf": F.count("*")
    }
    buckets = [
        F.struct(F.lit(bound).alias("upper_bound"), count.alias("requests"))
        for bound, count in counts.items()
    ]
    histogram = (
        _filter_requests(log)
        .filter(is_finite(latency))
        .groupBy("pod")
        .agg(F.array(*buckets).alias("buckets"), F.sum(latency).alias("latency_sum"))
        .select("pod", F.inline("buckets"), "latency_sum")
    )
    return keep_aggregate(
        histogram, ["pod", "upper_bound"], target, "latency_histogram", every
    )


def track_refresh_errors(
    log: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Track feature refreshes and errors per pod and minute, with a running total of errors."""
    counts_per_minute = (
        log.filter(F.col("kind") == "refresh")
        .groupBy("pod", period_start("logged_at", MINUTE).alias("minute_start"))
        .agg(
            F.count("*").alias("refreshes"),
            F.count_if(~F.col("status").eqNullSafe("success")).alias("errors"),
        )
    )

    def add_running_total(counts: DataFrame) -> DataFrame:
        cumulative_window = Window.partitionBy("pod").orderBy("minute_start")
        return counts.withColumn(
            "errors_total", F.sum("errors").over(cumulative_window)
        )

    return keep_aggregate(
        counts_per_minute,
        ["pod", "minute_start"],
        target,
        "refresh_errors",
        every,
        add_running_total,
    )
