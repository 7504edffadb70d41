"""Incrementally update a feature book as history files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditloom.operators.books import BookSpec, build_book
from creditloom.sources.files import Location
from creditloom.streaming.upserts import UpsertTable


def start_book_stream(
    stream_df: DataFrame,
    spec: BookSpec,
    location: Location,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that aggregates history rows by key and upserts the results into the feature book.

    The stream uses the same aggregation as the batch job and its sums are exact, so batch sizes, arrival order and
    restarts don't affect the result. No watermark is set because late rows must never be dropped.
    """
    return UpsertTable(location, [spec.key]).follow(
        build_book(stream_df, spec), trigger_interval
    )


def read_book(spec: BookSpec, location: Location) -> DataFrame:
    """Return the feature book as of the last committed batch."""
    return UpsertTable(location, [spec.key]).read()
