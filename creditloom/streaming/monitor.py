"""Monitor a score by cohort and score band as labelled applications arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.functions.bins import probability_band
from creditloom.functions.keys import cohort
from creditloom.operators.rates import with_event_rate
from creditloom.operators.statistics import outcome_counts
from creditloom.sources.files import Location
from creditloom.sources.schemas import APPLICATION_DATE, TARGET
from creditloom.streaming.upserts import UpsertTable

_KEYS = ("cohort", "band")


def cohort_bands(applications: DataFrame, score_col: str) -> DataFrame:
    """Return volume, event rate and mean score per cohort and score band, including null groups."""
    grouped = applications.groupBy(
        cohort(APPLICATION_DATE).alias("cohort"),
        probability_band(score_col).alias("band"),
    )
    rates_df = with_event_rate(
        grouped.agg(*outcome_counts(TARGET), F.avg(score_col).alias("mean_score"))
    )
    return rates_df.select(*_KEYS, "volume", "events", "event_rate", "mean_score")


def start_monitor_stream(
    stream_df: DataFrame,
    score_col: str,
    location: Location,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start upserting :func:`cohort_bands` results. State is only a few rows per month, so late rows are never dropped."""
    return UpsertTable(location, _KEYS).follow(
        cohort_bands(stream_df, score_col), trigger_interval
    )


def read_monitor(location: Location) -> DataFrame:
    """Return the monitoring table as of the last committed batch."""
    return UpsertTable(location, _KEYS).read()
