"""Feature screening queries: information value, binning, linearity, variance and correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.operators import information_value as iv
from creditloom.operators.binning import Binner
from creditloom.operators.correlation import correlate
from creditloom.operators.imputation import Imputer
from creditloom.operators.linearity import linearity, log_odds_points
from creditloom.operators.selection import variance_report
from creditloom.operators.summaries import with_row_number
from creditloom.operators.tree_bins import TreeBins, fit_tree_bins
from creditloom.plans.books import BUREAU, PREVIOUS
from creditloom.plans.preselection import preselect_on_sample, run_preselection
from creditloom.queries.workspace import (
    features,
    read_labelled,
    numeric_features,
    get_output_location,
    get_shared_store,
    read_unlabelled,
)
from creditloom.sources.raw import read_raw
from creditloom.sources.schemas import APPLICATION_DATE, CUSTOMER_KEY, TARGET

# Number of bins for each application feature that has a non-linear relationship with the log odds.
NON_LINEAR_FEATURES = {
    "days_employed": 2,
    "days_last_phone_change": 3,
    "amt_goods_price": 4,
    "years_beginexpluatation_medi": 2,
    "days_registration": 3,
}


def woe_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weight of evidence per bin for each application feature."""
    train = read_labelled(spark, folder)
    return iv.weight_of_evidence(iv.quantile_counts(train, features(train), TARGET))


def iv_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank application features by information value and label their predictive strength."""
    train = read_labelled(spark, folder)
    return iv.rank_by_information_value(train, features(train), TARGET).drop("volume")


def abt_iv_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return the information value and origin of each feature in the training analytical base table (ABT)."""
    abt = get_shared_store(spark, folder).table_for_shuffles("abt_train")
    feature_name = F.upper("feature")
    origin = (
        F.when(feature_name.endswith(f"_{BUREAU.suffix}".upper()), "bureau")
        .when(feature_name.endswith(f"_{PREVIOUS.suffix}".upper()), "previous")
        .otherwise("application")
    )
    ranking = iv.rank_by_information_value(abt, features(abt), TARGET)
    return ranking.select(
        feature_name.alias("feature"),
        origin.alias("origin"),
        "volume",
        "iv",
        "strength",
    )


def iv_bivariate_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bivariate report for all application features, with rounded values."""
    train = read_labelled(spark, folder)
    return iv.bivariate_report(iv.quantile_counts(train, features(train), TARGET))


def iv_bivariate_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by their rounded information value in the bivariate report."""
    report = iv_bivariate_table(spark, folder)
    feature_summary = report.groupBy("feature").agg(
        F.count("*").alias("bins"), F.max("feature_iv").alias("iv")
    )
    return with_row_number(feature_summary, F.desc("iv"), "feature")


def iv_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report how well the status, goods category and channel of previous applications predict current default."""
    previous_df = read_raw(spark, folder, "previous_application")
    categorical_cols = ["name_contract_status", "name_goods_category", "channel_type"]
    counts = iv.history_category_counts(
        previous_df,
        categorical_cols,
        read_labelled(spark, folder),
        CUSTOMER_KEY,
        TARGET,
    )
    return iv.odds_report(counts).withColumnRenamed("bin", "category")


def iv_by_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Report how well the age, amount and days overdue of bureau credits predict current default."""
    bureau = read_raw(spark, folder, "bureau")
    numeric_cols = ["days_credit", "amt_credit_sum", "credit_day_overdue"]
    return iv.odds_report(
        iv.history_width_counts(
            bureau, numeric_cols, read_labelled(spark, folder), CUSTOMER_KEY, TARGET
        )
    )


def quantile_bin_features(spark: SparkSession, folder: str) -> DataFrame:
    """Replace each numeric application feature with its decile bin."""
    train = read_labelled(spark, folder)
    return Binner.fit_quantiles(train, numeric_features(train)).transform(
        train.drop(APPLICATION_DATE)
    )


def _fit_non_linear(train: DataFrame) -> tuple[Imputer, TreeBins]:
    imputer = Imputer.fit(train, list(NON_LINEAR_FEATURES))
    return imputer, fit_tree_bins(imputer.transform(train), NON_LINEAR_FEATURES, TARGET)


def tree_bins_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and return supervised bins for the non-linear features."""
    _, bins = _fit_non_linear(read_labelled(spark, folder))
    return get_output_location(spark, "tree_bins_fit").write_table(
        bins.table(spark), files=1
    )


def tree_bins_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the supervised bins, then apply them to new applicants."""
    output = get_output_location(spark, "tree_bins_apply")
    imputer, bins = _fit_non_linear(read_labelled(spark, folder))
    imputed = imputer.save(output / "means").transform(
        read_unlabelled(spark, folder).select(CUSTOMER_KEY, *NON_LINEAR_FEATURES)
    )
    return bins.binner().save(output / "bins").transform(imputed)


def logodds_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the log odds of default per bin for each feature."""
    train = read_labelled(spark, folder)
    return log_odds_points(train, features(train), TARGET)


def logodds_linearity(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend whether to bin each numeric feature, ignoring single-class bins."""
    train = read_labelled(spark, folder)
    return linearity(log_odds_points(train, numeric_features(train), TARGET, clip=None))


def logodds_linearity_clipped(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend whether to bin each numeric or categorical feature, keeping single-class bins at a clipped rate."""
    return linearity(logodds_points(spark, folder))


def variance_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Identify numeric features whose variance is too low for modelling."""
    train = read_labelled(spark, folder)
    return variance_report(train, numeric_features(train))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between numeric features and flag redundant features."""
    train = read_labelled(spark, folder)
    return correlate(train, numeric_features(train)).table(spark)


def feature_preselection(spark: SparkSession, folder: str) -> DataFrame:
    """Screen the training base table for sparse and correlated features, and save the selected features."""
    return (
        run_preselection(get_shared_store(spark, folder))
        .table()
        .withColumn("feature", F.upper("feature"))
    )


def feature_preselection_sampled(spark: SparkSession, folder: str) -> DataFrame:
    """Screen application and bureau features, using a fixed-size sample of applicants for speed."""
    bureau = get_shared_store(spark, folder).table("book_bureau")
    result = preselect_on_sample(
        read_labelled(spark, folder),
        [bureau],
        get_output_location(spark, "feature_preselection_sampled"),
    )
    sample_rows = F.lit(result.rows).cast("bigint").alias("sample_rows")
    return result.table().select(
        F.upper("feature").alias("feature"), sample_rows, "null_pct", "decision"
    )
