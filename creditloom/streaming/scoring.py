"""Score streaming applications with a lightweight model that does not require the base table."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditloom.models.logit import Logit
from creditloom.operators.books import build_book
from creditloom.operators.fitted import FittedTransformer
from creditloom.operators.summaries import create_summary_df
from creditloom.plans.books import BUREAU
from creditloom.session import cached, checkpoint_table
from creditloom.sources.files import Location
from creditloom.sources.keyed_table import KeyedTable
from creditloom.sources.schemas import CUSTOMER_KEY, EXTERNAL_SCORES, TARGET
from creditloom.sources.scores import (
    SCORE,
    SCORE_DATE,
    SCORE_SCHEMA,
    ScoreStore,
    checked,
)
from creditloom.streaming.upserts import with_trigger

# The earliest scheduled end date among a customer's closed bureau credits.
BUREAU_FEATURE = "qt_min_days_credit_enddate_cred_act_cld_bureau"
PREDICTORS = (*EXTERNAL_SCORES, "days_birth", BUREAU_FEATURE)
_BATCH_COLUMN = "batch"


@dataclass(frozen=True)
class ArrivalScorer(FittedTransformer):
    """A logistic regression model and the precomputed customer features used to enrich each application."""

    stored_features: KeyedTable
    logit: Logit

    @classmethod
    def fit(cls, applications: DataFrame, bureau: DataFrame) -> Self:
        """Compute the bureau feature for all customers and fit on the labelled ``applications``."""
        bureau_inputs_df = bureau.select(
            CUSTOMER_KEY,
            "credit_active",
            "credit_currency",
            "days_credit",
            "days_credit_enddate",
        )
        features_df = checkpoint_table(
            build_book(bureau_inputs_df, BUREAU)
            .select(CUSTOMER_KEY, BUREAU_FEATURE)
            .dropna()
        )
        logit = Logit.fit(
            applications.join(features_df, CUSTOMER_KEY, "left"), PREDICTORS, TARGET
        )
        return cls(KeyedTable.of(features_df, CUSTOMER_KEY), logit)

    def transform(self, df: DataFrame) -> DataFrame:
        """Return each applicant's key and ``score``."""
        return self.logit.transform(self.stored_features.transform(df)).select(
            CUSTOMER_KEY, SCORE
        )


def start_scoring_stream(
    stream_df: DataFrame,
    model: FittedTransformer,
    location: Location,
    run_date: date | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that appends each applicant's score, dated ``run_date`` (default: the batch date).

    Output is partitioned by date and batch ID, and a partition becomes visible only when complete. Spark replays an
    interrupted batch with the same rows, ID and date, so a restart neither loses nor duplicates scores.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            for (score_date,) in batch_df.select(SCORE_DATE).take(1):
                scores_df = checked(
                    model.transform(batch_df).withColumn(SCORE_DATE, F.lit(score_date))
                )
                writer = scores_df.withColumn(
                    _BATCH_COLUMN, F.lit(batch_id)
                ).write.partitionBy(SCORE_DATE, _BATCH_COLUMN)
                writer.mode("overwrite").option(
                    "partitionOverwriteMode", "dynamic"
                ).parquet((location / "scores").path)

    dated_df = stream_df.withColumn(
        SCORE_DATE, F.current_date() if run_date is None else F.lit(run_date)
    )
    writer = dated_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", (location / "checkpoint").path
    )
    return with_trigger(writer, trigger_interval).start()


def read_scores(location: Location) -> DataFrame:
    """Return the scores from all completed batches."""
    if not (location / "scores").exists():
        return create_summary_df(location.spark, [], SCORE_SCHEMA)
    return ScoreStore(location / "scores").read().drop(_BATCH_COLUMN)
