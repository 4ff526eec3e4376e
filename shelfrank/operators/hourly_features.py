"""Incremental hourly updates to the daily features, computed only for the requested users and items.

Item features derive from additive aggregates, so posted events are added to the daily totals and events that have
expired from a trailing window are subtracted; a popular item's full history is never read. User session and
dispersion features are not additive, so they are recomputed from that user's events when a ranker needs them.
"""

from collections.abc import Sequence, Set
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.shop import PURCHASE, TRAILING_DAYS, count_events_named
from shelfrank.functions.times import DAY, HOUR, micros_between, period_number
from shelfrank.operators.candidates import (
    USER_COUNTS,
    CandidateFeatures,
    item_features,
    user_features,
)
from shelfrank.operators.interactions import pair_activity
from shelfrank.operators.items import item_activity
from shelfrank.operators.sessions import session_features
from shelfrank.operators.skew import join_dimension
from shelfrank.operators.users import UNVISITED_CATEGORY_ENTROPY, user_feature_table
from shelfrank.sources.workspace import materialize


class HourlyFeatures:
    """Point-in-time features for each of ``hours``, built from the daily features and posted events.

    ``posted_events`` are cleaned events with a ``received_at`` column. Each takes effect in the hour after the later
    of its event time and its ingestion time.
    """

    def __init__(
        self, daily: CandidateFeatures, posted_events: DataFrame, hours: Sequence[int]
    ):
        available_at = F.greatest("received_at", "ts")
        if daily.posted_until is not None:
            watermark = F.timestamp_micros(F.lit(daily.posted_until))
            posted_events = posted_events.filter(
                (F.col("received_at") > watermark) | (F.col("ts") > watermark)
            )
        self.daily, self.hours = daily, hours
        self.posts = posted_events.select(
            *daily.events.columns,
            (period_number(available_at, HOUR) + 1).alias("from_hour"),
        )

    def of_users(self, user_hours: DataFrame, required_features: Set[str]) -> DataFrame:
        """Add at least ``required_features`` to (user_id, hour) rows. Users without events are dropped."""
        if required_features.isdisjoint(self.daily.users.drop(*USER_COUNTS).columns):
            return self._with_user_counts(user_hours)
        user_hours = materialize(
            user_hours.withColumn("stand_in", F.monotonically_increasing_id())
        )
        surrogate_keys = user_hours.select("user_id", "hour", "stand_in").toDF(
            "visitorid", "hour", "user_id"
        )
        events = materialize(
            self._aged(self._until_their_hour(self.daily.events, surrogate_keys))
        )
        recomputed = user_feature_table(
            events,
            pair_activity(events),
            session_features(events),
            self.daily.listings,
            0,
        )
        diversity = (
            F.col("category_diversity")
            + self._category_count() * UNVISITED_CATEGORY_ENTROPY
        )
        recomputed = recomputed.join(
            surrogate_keys.drop("visitorid"), "user_id"
        ).withColumn("category_diversity", diversity)
        features = (
            user_features(recomputed, self._as_of)
            .drop("user_hour")
            .withColumnRenamed("user_id", "stand_in")
        )
        return user_hours.join(features, "stand_in").drop("stand_in")

    def of_items(self, item_hours: DataFrame) -> DataFrame:
        """Return all features for distinct (item_id, hour) rows. Items without events are dropped."""
        daily, join_keys = self.daily, ["item_id", "hour"]
        deltas = pair_activity(
            self._aged(self._per_hour(self.posts).filter("from_hour <= hour")),
            by=["hour"],
        )
        posted_pairs = self.posts.select("user_id", "item_id").distinct()
        existing_pairs = daily.seen.join(
            posted_pairs, ["user_id", "item_id"], "left_semi"
        ).distinct()
        deltas = deltas.join(
            existing_pairs.withColumn("visitors", F.lit(0)),
            ["user_id", "item_id"],
            "left",
        )
        parts = (
            item_hours.join(daily.item_totals, "item_id"),
            deltas.fillna({"visitors": 1}),
            self._expired(),
        )
        combined = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts
        )
        activity = item_activity(combined, TRAILING_DAYS, by=["hour"]).join(
            item_hours, join_keys, "left_semi"
        )
        features = item_features(activity.join(daily.listings, "item_id", "left"))
        return features.withColumnRenamed("item_hour", "hour")

    def seen_by(self, surrogate_keys: DataFrame) -> DataFrame:
        """For each surrogate user_id, return the items its ``visitorid`` had interacted with as of its ``hour``."""
        return self._until_their_hour(self.daily.seen, surrogate_keys)

    def _with_user_counts(self, user_hours: DataFrame) -> DataFrame:
        grouped = (
            self._per_hour(self.posts)
            .filter("from_hour <= hour")
            .groupBy("user_id", "hour")
        )
        posted_counts = grouped.agg(
            F.array(F.count("*"), count_events_named(PURCHASE)).alias("posted")
        )
        totals = {
            name: F.zeroifnull(name) + F.zeroifnull(F.col("posted")[i])
            for i, name in enumerate(USER_COUNTS)
        }
        joined = user_hours.join(
            self.daily.users.select("user_id", *USER_COUNTS), "user_id", "left"
        )
        updated = joined.join(posted_counts, ["user_id", "hour"], "left").withColumns(
            totals
        )
        return updated.filter("user_events > 0").drop("posted")

    def _until_their_hour(
        self, daily_df: DataFrame, surrogate_keys: DataFrame
    ) -> DataFrame:
        combined = daily_df.unionByName(
            self.posts.select(*daily_df.columns, "from_hour"), allowMissingColumns=True
        )
        joined = join_dimension(
            combined.withColumnRenamed("user_id", "visitorid"),
            surrogate_keys,
            "visitorid",
            "inner",
        )
        return joined.filter("from_hour IS NULL OR from_hour <= hour").select(
            *daily_df.columns, "hour"
        )

    def _expired(self) -> DataFrame:
        """Return negative counts for the daily events that have expired from a trailing window by each hour."""
        daily_micros = self._daily_micros or 0
        latest_micros = max(self._as_of_micros.values())

        def window_start(micros: int, days: int) -> Column:
            return F.timestamp_micros(F.lit(micros - days * DAY))

        expiry_filters = [
            F.col("ts").between(
                window_start(daily_micros, days), window_start(latest_micros, days)
            )
            for days in TRAILING_DAYS
        ]
        counts = []
        for days in TRAILING_DAYS:
            is_expired = (F.col("ts") >= window_start(daily_micros, days)) & (
                F.col("age") > days * DAY
            )
            counts.append((-F.count_if(is_expired)).alias(f"events_{days}d"))
            counts.append(
                (-F.count_if(is_expired & (F.col("event") == PURCHASE))).alias(
                    f"purchases_{days}d"
                )
            )
        expiring_events = self.daily.events.filter(reduce(or_, expiry_filters))
        return (
            self._aged(self._per_hour(expiring_events))
            .groupBy("item_id", "hour")
            .agg(*counts)
        )

    def _category_count(self) -> Column:
        """Return the number of distinct categories visited by any user as of each hour."""
        items = self.daily.items.select(
            "item_id", F.lit(min(self.hours)).alias("from_hour")
        )
        visits = join_dimension(
            items.union(self.posts.select(items.columns)),
            self.daily.listings,
            "item_id",
            "inner",
        )
        first_visits = (
            visits.filter("category_id IS NOT NULL")
            .groupBy("category_id")
            .agg(F.min("from_hour").alias("first"))
        )
        counts = first_visits.agg(
            *(F.count_if(F.col("first") <= hour) for hour in self.hours)
        ).first()
        return _lookup_by_hour(dict(zip(self.hours, counts, strict=True)))

    @cached_property
    def _daily_micros(self) -> int | None:
        return (
            self.posts.sparkSession.range(1)
            .select(F.unix_micros(self.daily.as_of))
            .first()[0]
        )

    @cached_property
    def _as_of_micros(self) -> dict[int, int]:
        """The latest event time as of each hour, used as the reference time for ages and trailing windows."""
        max_posted_times = (
            F.max(F.when(F.col("from_hour") <= hour, F.unix_micros("ts")))
            for hour in self.hours
        )
        latest = self.posts.agg(
            *(
                F.zeroifnull(F.greatest(time, F.lit(self._daily_micros)))
                for time in max_posted_times
            )
        )
        return dict(zip(self.hours, latest.first(), strict=True))

    @property
    def _as_of(self) -> Column:
        return F.timestamp_micros(_lookup_by_hour(self._as_of_micros))

    def _per_hour(self, events: DataFrame) -> DataFrame:
        return events.withColumn(
            "hour", F.explode(F.lit(list(self.hours)).cast("array<bigint>"))
        )

    def _aged(self, events: DataFrame) -> DataFrame:
        return events.withColumn("age", micros_between("ts", self._as_of))


def _lookup_by_hour(values_by_hour: dict[int, int]) -> Column:
    keys, values = (
        F.lit(list(elements)).cast("array<bigint>")
        for elements in (values_by_hour, values_by_hour.values())
    )
    return F.map_from_arrays(keys, values)[F.col("hour")]
