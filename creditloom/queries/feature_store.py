"""Queries that build and profile feature books and analytical base tables (ABTs)."""

from collections.abc import Sequence
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.sqltext import quoted
from creditloom.operators.books import (
    join_books,
    build_book,
    repartition_by_key,
    with_slice_flags,
)
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.columns import columns_except
from creditloom.operators.preparation import route
from creditloom.operators.profiling import profile, role, exceeds_null_threshold
from creditloom.plans.books import (
    BUREAU,
    BUREAU_STATUS_MONTHS,
    BUREAU_STATUSES,
    bureau_status_book,
)
from creditloom.plans.feature_store import CUSTOMER_BOOKS, FeatureStore
from creditloom.queries.workspace import (
    OUTPUT_SETTING,
    get_output_location,
    get_shared_store,
)
from creditloom.sources.files import scratch_location
from creditloom.sources.raw import read_raw
from creditloom.sources.schemas import (
    BUREAU_CREDIT_KEY,
    CUSTOMER_KEY,
    NON_FEATURES,
    TARGET,
)


def bureau_credit_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each bureau row's recency windows and credit types, to trace a feature value to its source rows."""
    flagged_df = with_slice_flags(read_raw(spark, folder, "bureau"), BUREAU.slices)
    return flagged_df.select(
        BUREAU_CREDIT_KEY,
        CUSTOMER_KEY,
        *(slice_spec.name for slice_spec in BUREAU.slices),
    )


def book_bureau_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return 64 monthly status features per bureau credit."""
    return get_shared_store(spark, folder).rebuild("book_bureau_balance")


def bureau_status_months(spark: SparkSession, folder: str) -> DataFrame:
    """Count each bureau credit's monthly records by status and recency window; empty windows yield null."""
    balance_df = with_slice_flags(
        read_raw(spark, folder, "bureau_balance"), BUREAU_STATUSES
    )
    book = build_book(
        repartition_by_key(balance_df, BUREAU_STATUS_MONTHS), BUREAU_STATUS_MONTHS
    )
    features = BUREAU_STATUS_MONTHS.features(
        [status.name for status in BUREAU_STATUSES]
    )
    return book.select(
        BUREAU_CREDIT_KEY,
        *(feature.name for feature in sorted(features, key=attrgetter("slice_no"))),
    )


def book_bureau(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return 154 features per customer, aggregated from credits at other lenders."""
    return get_shared_store(spark, folder).rebuild("book_bureau")


def book_bureau_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly bureau statuses into on-time and delinquency frequencies per customer."""
    balance_book = get_shared_store(spark, folder).table("book_bureau_balance")
    return bureau_status_book(read_raw(spark, folder, "bureau"), balance_book)


def book_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return 24 payment features per loan."""
    return get_shared_store(spark, folder).rebuild("book_installments")


def book_pos_cash(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide point-of-sale and cash loan book; return its features by loan and status."""
    store = get_shared_store(spark, folder)
    by_status_df = store.rebuild("pos_cash_by_status")
    store.rebuild("book_pos_cash")
    return by_status_df


def book_credit_card(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide credit card book; return its features by card and status."""
    store = get_shared_store(spark, folder)
    by_status_df = store.rebuild("credit_card_by_status")
    store.rebuild("book_credit_card")
    return by_status_df


def book_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide previous applications book; return its non-null values by customer and feature."""
    book = get_shared_store(spark, folder).rebuild("book_previous")
    features = columns_except(book, [CUSTOMER_KEY])
    return with_feature_names(
        melt(book, features, keep=[CUSTOMER_KEY]), features
    ).select(CUSTOMER_KEY, "feature", "value")


def book_previous_null_cut(spark: SparkSession, folder: str) -> DataFrame:
    """Write the previous applications book without its sparse features; return every feature's profile."""
    store = get_shared_store(spark, folder)
    book = store.table("book_previous")
    profile_df = get_output_location(spark, "book_previous_null_cut").write_table(
        profile(book.drop(CUSTOMER_KEY))
    )
    store.rebuild(
        "book_previous_null_cut", book_previous=book, previous_nulls=profile_df
    )
    return profile_df.drop("data_type", "filled").withColumn(
        "kept", ~exceeds_null_threshold(inclusive=True)
    )


def _compute_book_coverage(
    base: DataFrame, books: Sequence[DataFrame], keep: Sequence[str]
) -> DataFrame:
    """Return each applicant's match flag, non-null feature count and sum of absolute values for each book."""
    books_by_source = dict(zip(("bureau", "previous"), books, strict=True))
    arrays_df = base.selectExpr(
        *keep,
        *(
            f"array_compact(CAST(array({', '.join(map(quoted, book.columns[1:]))}) AS array<double>)) AS {source}"
            for source, book in books_by_source.items()
        ),
    )
    coverage_df = arrays_df.selectExpr(
        *keep,
        *(f"size({source}) AS {source}_filled" for source in books_by_source),
        *(
            f"aggregate({source}, 0D, (total, value) -> total + abs(value)) AS {source}_total"
            for source in books_by_source
        ),
    )
    metric_columns = columns_except(coverage_df, keep)
    key_dfs = [
        book.selectExpr(CUSTOMER_KEY, f"true AS in_{source}")
        for source, book in books_by_source.items()
    ]
    match_flags = (
        f"in_{source} IS NOT NULL AS in_{source}" for source in books_by_source
    )
    return join_books(coverage_df, CUSTOMER_KEY, key_dfs).selectExpr(
        *keep, *match_flags, *metric_columns
    )


def abt_train(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training ABT; return feature book coverage for each labelled applicant."""
    store = get_shared_store(spark, folder)
    return _compute_book_coverage(
        store.rebuild("abt_train"),
        store.tables(*CUSTOMER_BOOKS),
        [CUSTOMER_KEY, TARGET],
    )


def abt_test(spark: SparkSession, folder: str) -> DataFrame:
    """Write the scoring ABT; return feature book coverage for each new applicant."""
    store = get_shared_store(spark, folder)
    return _compute_book_coverage(
        store.rebuild("abt_test"), store.tables(*CUSTOMER_BOOKS), [CUSTOMER_KEY]
    )


def feature_store_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all books and ABTs in the configured output folder, or build them in a new scratch folder."""
    return FeatureStore(
        spark, folder, spark.conf.get(OUTPUT_SETTING, scratch_location(spark).path)
    ).refresh()


def profile_abt(spark: SparkSession, folder: str) -> DataFrame:
    """Return the role, null statistics, cardinality and preprocessing route of each training ABT column."""
    feature = F.col("feature")
    return profile(get_shared_store(spark, folder).table("abt_train")).select(
        F.upper(feature).alias("feature"),
        role(feature, [CUSTOMER_KEY], [TARGET]).alias("role"),
        "null_count",
        "null_pct",
        "cardinality",
        F.when(
            ~feature.isin(*NON_FEATURES),
            route(F.col("data_type"), F.col("cardinality")),
        ).alias("route"),
    )
