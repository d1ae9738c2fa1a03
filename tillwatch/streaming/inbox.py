"""Streaming Parquet file sources, and helpers that replay archived tables through streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.functions.clock import timestamp_ntz_literal
from tillwatch.runtime import scratch_folder
from tillwatch.sources.csv_files import restore_deliveries, stream_raw_lines
from tillwatch.sources.folders import create_file_stream_reader
from tillwatch.sources.inputs import SCHEMAS
from tillwatch.streaming.base import StreamJob

# Spark drops rows behind the watermark only from the third micro-batch on, so a shorter replay would not exercise that.
REPLAY_PERIODS = 3


def feed_stream(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read feed messages from ``inbox`` as a stream."""
    return create_file_stream_reader(
        spark, SCHEMAS["transaction_feed"], batch_bytes
    ).parquet(inbox)


def score_stream(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read risk scores from ``inbox`` as a stream."""
    return create_file_stream_reader(
        spark, SCHEMAS["risk_scores"], batch_bytes
    ).parquet(inbox)


def _split_into_periods(
    df: DataFrame, time_column: str, num_periods: int
) -> list[DataFrame]:
    """Split ``df`` by ``time_column`` into ``num_periods`` consecutive periods of equal length."""
    timestamp = col(time_column).cast("timestamp_ntz")
    min_time, max_time = df.agg(F.min(timestamp), F.max(timestamp)).first()
    if min_time is None:
        return [df] * num_periods
    start_conditions = [
        timestamp
        >= timestamp_ntz_literal(
            min_time + (max_time - min_time) * period / num_periods
        )
        for period in range(num_periods)
    ]
    return [
        df.filter(started & ~ended)
        for started, ended in zip(start_conditions, [*start_conditions[1:], lit(False)])
    ]


def replay_feed(
    job: StreamJob,
    feed_df: DataFrame,
    risk_scores_df: DataFrame | None = None,
    num_periods: int = REPLAY_PERIODS,
) -> DataFrame:
    """Replay an archived feed, and optionally archived risk scores, through a new job and return its result.

    The archive is replayed one period at a time, in arrival order. The job stops after each period and resumes
    from its checkpoint for the next.
    """
    folder = scratch_folder(job.spark, "inbox")
    sources = [
        (
            feed_stream,
            f"{folder}/feed",
            _split_into_periods(feed_df, "received_at", num_periods),
        )
    ]
    if risk_scores_df is not None:
        sources.append(
            (
                score_stream,
                f"{folder}/scores",
                _split_into_periods(risk_scores_df, "scored_at", num_periods),
            )
        )
    for period in range(num_periods):
        for _, inbox, period_dfs in sources:
            period_dfs[period].write.mode("append").parquet(inbox)
        job.catch_up(
            *[read_stream(job.spark, inbox) for read_stream, inbox, _ in sources]
        )
    return job.result()


def replay_deliveries(
    job: StreamJob, lines_df: DataFrame, num_periods: int = REPLAY_PERIODS
) -> DataFrame:
    """Replay archived CSV lines through a job that reads CSV files. See :func:`replay_feed`."""
    landing_folder = scratch_folder(job.spark, "landing")
    for period_df in _split_into_periods(lines_df, "delivered_on", num_periods):
        restore_deliveries(period_df, landing_folder)
        job.catch_up(stream_raw_lines(job.spark, landing_folder))
    return job.result()
