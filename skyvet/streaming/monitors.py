"""Running aggregates over incoming log lines and scores.

These jobs use no watermark, because lines can arrive weeks late and must still be counted. Only the small
hourly health metrics are kept in streaming state. The other monitors store their inputs by day, and each
micro-batch recomputes only the affected keys, reading only the affected days.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyvet.functions.numbers import finite_or_null
from skyvet.functions.signal import with_signal_quality
from skyvet.functions.times import HOUR, arrival_micros, period_start, whole_seconds
from skyvet.operators.cleaning import clean_log, is_valid_line, parse_readings
from skyvet.operators.diagnostics import filter_valid_scores
from skyvet.operators.registry import with_stored_threshold
from skyvet.operators.sky import CROSS_CHANNEL_AGGREGATES, aggregate_epochs
from skyvet.primitives.joins import broadcast_if_small
from skyvet.schema import EPOCH_KEYS
from skyvet.sources.batches import FILING_DAY, BatchTable, filing_day
from skyvet.streaming.base import UpsertJob

LATE_AFTER_SECONDS = 60


class ReceiverHealth(UpsertJob):
    """Count corrupt, idle and late lines per receiver and arrival hour."""

    keys = ("receiver_id", "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines_df = parse_readings(stream_df, ["pc"]).select(
            *EPOCH_KEYS,
            whole_seconds(arrival_micros(stream_df)).alias("arrival"),
            is_valid_line(stream_df).alias("intact"),
            F.expr(f"coalesce({finite_or_null('pc')} > 0, false) AS active"),
        )
        return lines_df.groupBy(
            "receiver_id", period_start(F.col("arrival"), HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("raw_rows"),
            F.expr("count_if(NOT intact) AS dropped_rows"),
            F.expr("count_if(intact AND NOT active) AS idle_rows"),
            F.expr(
                f"count_if(arrival - {LATE_AFTER_SECONDS} > epoch_time) AS late_rows"
            ),
        )


class DailyAggregationJob(UpsertJob):
    """Base class for jobs that aggregate facts by ``keys``. All facts for a key must fall within one day."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fact_table = BatchTable(spark, f"{folder}/facts")

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Return the facts to store for a batch: ``keys``, a non-null ``epoch_time`` and the inputs to ``summarize``."""

    @abstractmethod
    def summarize(self, facts_df: DataFrame) -> DataFrame:
        """Aggregate the facts into one row per key."""

    def changes(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        facts_df = self.facts(batch_df).select("*", filing_day(F.col("epoch_time")))
        self.fact_table.write(facts_df, batch_id)
        self.fact_table.compact(schema=facts_df.schema)
        new_facts_df = self.fact_table.read([batch_id], facts_df.schema)
        affected_days = new_facts_df.agg(F.collect_set(FILING_DAY)).first()[0]
        stored_df = self.fact_table.read(schema=facts_df.schema).filter(
            F.col(FILING_DAY).isin(affected_days)
        )
        affected_keys_df = broadcast_if_small(
            new_facts_df.select(*self.keys).distinct()
        )
        return self.summarize(
            stored_df.join(affected_keys_df, list(self.keys), "left_semi")
        )


class SkyStatistics(DailyAggregationJob):
    """Maintain the cross-channel statistics that do not depend on earlier epochs, updating them as lines arrive."""

    keys = EPOCH_KEYS
    _statistics = {
        name: spec
        for name, spec in CROSS_CHANNEL_AGGREGATES.items()
        if "doppler_pseudo_residual" not in name
    }

    def facts(self, batch_df: DataFrame) -> DataFrame:
        input_columns = dict.fromkeys(
            name.rpartition("_")[0] for name in self._statistics
        )
        return with_signal_quality(
            clean_log(batch_df.filter("epoch_time IS NOT NULL"))
        ).select(*EPOCH_KEYS, *input_columns)

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        return aggregate_epochs(
            facts_df, {"channel_rows": ("count", "true"), **self._statistics}
        )


class ScoreMonitor(DailyAggregationJob):
    """Aggregate scores per detector and hour, setting ``all_below`` when no score reaches the detector's threshold."""

    keys = ("detector_id", "hour_start")

    def __init__(self, spark: SparkSession, folder: str, detectors: DataFrame):
        super().__init__(spark, folder)
        self.detectors = detectors

    def facts(self, batch_df: DataFrame) -> DataFrame:
        hour_start = period_start(F.col("epoch_time"), HOUR).alias("hour_start")
        return (
            filter_valid_scores(batch_df)
            .select("detector_id", hour_start, *EPOCH_KEYS, "p")
            .distinct()
        )

    def summarize(self, facts_df: DataFrame) -> DataFrame:
        scores_df = facts_df.groupBy(*self.keys, *EPOCH_KEYS).agg(F.max("p").alias("p"))
        return (
            with_stored_threshold(scores_df, self.detectors)
            .groupBy(*self.keys)
            .agg(
                F.count("*").alias("scores"),
                F.avg("p").alias("p_mean"),
                F.max("p").alias("p_max"),
                F.expr("count_if(p > stored_threshold) AS alarms"),
                F.expr("bool_and(p < stored_threshold) AS all_below"),
            )
        )
