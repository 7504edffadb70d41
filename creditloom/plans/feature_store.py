"""Feature store: feature books and analytical base tables (ABTs) built from the raw tables.

Each table is written by one job, which reads a raw table and the outputs of upstream jobs. On completion,
a job writes a manifest to ``receipts/``. A table is up to date only while its manifest matches the current
inputs and the files in storage, so an interrupted run can resume, a partially written table is never
used, and new raw data rebuilds only the tables downstream of it.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditloom import __version__
from creditloom.operators.book_spec import BookSpec
from creditloom.operators.books import (
    join_books,
    build_book,
    build_book_by_label,
    build_book_in_slices,
    spread_labels,
)
from creditloom.operators.columns import numeric_columns, columns_except
from creditloom.operators.profiling import (
    MAX_NULL_PCT,
    drop_profiled_columns,
    count_non_nulls_by_column,
    count_non_nulls_per_row,
    null_profile,
    exceeds_null_threshold,
)
from creditloom.operators.summaries import create_summary_df
from creditloom.plans import books
from creditloom.session import run_concurrently, get_session_for_size
from creditloom.sources.files import Location, digest
from creditloom.sources.raw import RawTables
from creditloom.sources.schemas import CUSTOMER_KEY

log = logging.getLogger(__name__)

# If "true", each file is sorted by the table's key to enable data skipping. There is no global sort.
SORT_SETTING = "spark.creditloom.sortBooks"


@dataclass(frozen=True)
class Job:
    """Build specification for one table.

    Attributes:
        build: Transformation called with the raw table, if any, followed by the upstream tables.
        raw: Name of the raw input table.
        needs: Names of the upstream tables.
        definition: Configuration that invalidates the table when it changes.
        sparse: Whether the output is mostly null.
        only_counts: Whether the job needs only the non-null counts of upstream numeric columns.
        combines: Whether the job aggregates its raw table map-side. Such a job can't control its own
            parallelism, so it gets a session configured to provide enough tasks.
    """

    build: Callable[..., DataFrame]
    raw: str | None = None
    needs: tuple[str, ...] = ()
    definition: object = None
    sparse: bool = False
    only_counts: bool = False
    combines: bool = False


def _make_status_book_job(raw: str, spec: BookSpec) -> Job:
    return Job(
        partial(build_book_by_label, spec=spec, status=books.CONTRACT_STATUS),
        raw,
        definition=spec,
    )


def _count_nulls(book: DataFrame) -> DataFrame:
    return null_profile(book.drop(CUSTOMER_KEY))


def _drop_sparse_columns(book: DataFrame, profile_df: DataFrame) -> DataFrame:
    return drop_profiled_columns(
        book, profile_df.filter(exceeds_null_threshold(inclusive=True))
    )


def _build_base_table(applications: DataFrame, *customer_books: DataFrame) -> DataFrame:
    return join_books(applications, CUSTOMER_KEY, customer_books)


LOAN_BOOKS = ("book_pos_cash", "book_credit_card", "book_installments")
CUSTOMER_BOOKS = ("book_bureau", "book_previous_null_cut")
BASE_TABLES = ("abt_train", "abt_test")

JOBS = {
    "book_bureau_balance": Job(
        books.bureau_balance_book, "bureau_balance", definition=books.BUREAU_BALANCE
    ),
    "book_bureau": Job(
        partial(build_book_in_slices, spec=books.BUREAU),
        "bureau",
        definition=books.BUREAU,
    ),
    "pos_cash_by_status": _make_status_book_job("pos_cash_balance", books.POS_CASH),
    "book_pos_cash": Job(
        partial(spread_labels, spec=books.POS_CASH), needs=("pos_cash_by_status",)
    ),
    "credit_card_by_status": _make_status_book_job(
        "credit_card_balance", books.CREDIT_CARD
    ),
    "book_credit_card": Job(
        partial(spread_labels, spec=books.CREDIT_CARD), needs=("credit_card_by_status",)
    ),
    "book_installments": Job(
        partial(build_book, spec=books.INSTALLMENTS),
        "installments_payments",
        definition=books.INSTALLMENTS,
        combines=True,
    ),
    "book_previous": Job(
        books.previous_book,
        "previous_application",
        LOAN_BOOKS,
        books.PREVIOUS,
        sparse=True,
    ),
    "previous_nulls": Job(_count_nulls, needs=("book_previous",), only_counts=True),
    "book_previous_null_cut": Job(
        _drop_sparse_columns,
        needs=("book_previous", "previous_nulls"),
        definition=MAX_NULL_PCT,
    ),
    "abt_train": Job(_build_base_table, "application_train", CUSTOMER_BOOKS),
    "abt_test": Job(_build_base_table, "application_test", CUSTOMER_BOOKS),
}

# Output tables of a refresh. Each is a wide table with one row per key.
DELIVERED = (
    "book_bureau_balance",
    *LOAN_BOOKS,
    "book_previous",
    *CUSTOMER_BOOKS,
    *BASE_TABLES,
)


class FeatureStore:
    """Builds and reads the tables under ``output_folder``, using the raw tables in ``raw_folder``.

    Use one instance per run: each table's files are validated once and the result is cached.
    """

    def __init__(self, spark: SparkSession, raw_folder: str, output_folder: str):
        self.spark = spark
        self.raw = RawTables(spark, raw_folder)
        self.location = Location(spark, output_folder)
        self._sorted = spark.conf.get(SORT_SETTING, "false") == "true"
        self._stamps: dict[str, str] = {}
        self._receipts: dict[str, dict] = {}
        self._to_describe: tuple[str, ...] = ()

    def stamp(self, name: str) -> str:
        """Return a hash of a table's dependencies: package version, job definition and inputs."""
        if name not in self._stamps:
            job = JOBS[name]
            raw_fingerprint = job.raw and self.raw.locate(job.raw).fingerprint()
            self._stamps[name] = digest(
                [
                    __version__,
                    name,
                    job.definition,
                    raw_fingerprint,
                    *map(self.stamp, job.needs),
                ]
            )
        return self._stamps[name]

    def receipt(self, name: str) -> dict | None:
        """Return a table's manifest, or None if the table is missing, incomplete or stale."""
        if name not in self._receipts and self._receipt_file(name).exists():
            manifest = self._receipt_file(name).read_json()
            if (
                manifest["stamp"] == self.stamp(name)
                and manifest["files"] == (self.location / name).fingerprint()
            ):
                self._receipts[name] = manifest
        return self._receipts.get(name)

    def table(self, name: str) -> DataFrame:
        """Read a table, first building it and its dependencies if they are missing or stale."""
        with (self.location / name).lock():
            if manifest := self.receipt(name):
                return (self.location / name).read_table(
                    StructType.fromJson(manifest["schema"])
                )
            return self.rebuild(name)

    def table_for_shuffles(self, name: str) -> DataFrame:
        """Like :meth:`table`, but for grouping or sorting: the task count doesn't grow with the row count."""
        return (self.location / name).read_for_shuffles(self.table(name).schema)

    def tables(self, *names: str) -> list[DataFrame]:
        """Read several tables, building missing or stale ones concurrently."""
        return run_concurrently(
            self.spark, [partial(self.table, name) for name in names]
        )

    def rebuild(self, name: str, **provided_inputs: DataFrame) -> DataFrame:
        """Run a table's job even if the table is up to date, and return the written table.

        Upstream tables are read from the store unless they are passed in ``provided_inputs``.
        """
        job = JOBS[name]
        target = self.location / name
        observation = Observation()
        with target.lock():
            dependency_hash = self.stamp(name)
            raw_dfs = [self._read_raw(job)] if job.raw else []

            def build_and_write() -> DataFrame:
                missing_inputs = [
                    dep for dep in job.needs if dep not in provided_inputs
                ]
                inputs = provided_inputs | dict(
                    zip(missing_inputs, self.tables(*missing_inputs), strict=True)
                )
                if job.only_counts:
                    inputs |= {
                        dep: (self.location / dep).read_for_counts()
                        for dep in missing_inputs
                    }
                df = job.build(*raw_dfs, *map(inputs.get, job.needs))
                df = df.sortWithinPartitions(df.columns[0]) if self._sorted else df
                extra_metrics = (
                    [_count_non_numeric_values(df)] if name in self._to_describe else []
                )
                return target.write_table(
                    df.observe(observation, F.count("*").alias("rows"), *extra_metrics),
                    sparse=job.sparse,
                )

            written_df, *input_stats = run_concurrently(
                self.spark,
                [
                    build_and_write,
                    *(partial(_compute_input_stats, df, name) for df in raw_dfs),
                ],
            )
            metrics = (
                observation.get
                | {"columns": len(written_df.columns)}
                | dict(*input_stats)
            )
            log.info("Wrote %s: %s", name, metrics)
            metadata = {
                "stamp": dependency_hash,
                "files": target.fingerprint(),
                "schema": written_df.schema.jsonValue(),
            }
            self._receipt_file(name).write_json(metrics | metadata)
            self._receipts[name] = metrics | metadata
            return written_df

    def refresh(self) -> DataFrame:
        """Validate the raw tables, build any missing or stale tables, and return a summary of the outputs."""
        self.raw.read_all([job.raw for job in JOBS.values() if job.raw])
        self._to_describe = DELIVERED
        table_stats = run_concurrently(
            self.spark, [partial(self._describe, name) for name in DELIVERED]
        )
        schema = "job string, row_count bigint, column_count int, filled_cells bigint"
        return create_summary_df(self.spark, table_stats, schema)

    def _read_raw(self, job: Job) -> DataFrame:
        raw_df = self.raw.read(job.raw)
        session = (
            get_session_for_size(self.spark, raw_df.count(), len(raw_df.columns))
            if job.combines
            else self.spark
        )
        return (
            raw_df
            if session is self.spark
            else RawTables(session, self.raw.folder.path).read(job.raw)
        )

    def _describe(self, name: str) -> tuple[str, int, int, int]:
        """Return a table's name, row count, column count and non-null value count.

        Numeric columns are counted from Parquet statistics. Other columns are counted on write during a
        refresh, or else with a single scan.
        """
        df = self.table(name)
        manifest = self.receipt(name)
        if "filled_cells" not in manifest:
            non_numeric_count = manifest.get("filled_non_numbers")
            non_numeric_count = (
                df.agg(_count_non_numeric_values(df)).first()[0]
                if non_numeric_count is None
                else non_numeric_count
            )
            numeric_counts = count_non_nulls_by_column(
                (self.location / name).read_for_counts(), numeric_columns(df)
            )
            manifest["filled_cells"] = sum(numeric_counts) + non_numeric_count
            with (self.location / name).lock():
                self._receipt_file(name).write_json(manifest)
        return name, manifest["rows"], manifest["columns"], manifest["filled_cells"]

    def _receipt_file(self, name: str) -> Location:
        return self.location / "receipts" / f"{name}.json"


def _count_non_numeric_values(df: DataFrame) -> Column:
    non_numeric_columns = columns_except(df, numeric_columns(df))
    return F.coalesce(
        F.sum(count_non_nulls_per_row(non_numeric_columns)), F.lit(0)
    ).alias("filled_non_numbers")


def _compute_input_stats(raw: DataFrame, job: str) -> dict[str, int]:
    agg_exprs = [
        F.count("*").alias("input_rows"),
        F.lit(len(raw.columns)).alias("input_columns"),
    ]
    if job in BASE_TABLES:
        agg_exprs.append(F.count_distinct(CUSTOMER_KEY).alias("applicants"))
    return raw.agg(*agg_exprs).first().asDict()
