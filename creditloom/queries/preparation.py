"""Feature preparation queries. Each transformer is fitted on labelled applications, saved, and applied from saved state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.keys import TRAIN
from creditloom.functions.sqltext import column
from creditloom.operators.cells import melt, with_feature_names
from creditloom.operators.columns import columns_except, text_columns
from creditloom.operators.encoding import OneHotEncoder, OrdinalEncoder
from creditloom.operators.imputation import REVIEW_LABEL, Imputer
from creditloom.operators.sampling import (
    NUM_FOLDS,
    sample_exactly,
    with_folds,
    with_holdout,
)
from creditloom.operators.scaling import Scaler
from creditloom.operators.summaries import union_with_label
from creditloom.operators.target_encoding import TargetEncoder, variance_blend
from creditloom.plans.boosted import Matrix
from creditloom.plans.preselection import SAMPLE_SIZE
from creditloom.queries.workspace import (
    features,
    read_labelled,
    numeric_features,
    get_output_location,
    read_unlabelled,
    union_new_applicants,
)
from creditloom.session import run_concurrently
from creditloom.sources.raw import read_raw
from creditloom.sources.schemas import APPLICATION_DATE, CUSTOMER_KEY, LOAN_KEY, TARGET

# Application columns that use -1 as a sentinel for "unknown".
UNKNOWN_CODES = {
    "region_rating_client": -1,
    "own_car_age": -1,
    "cnt_enquiries_year": -1,
}
FREE_TEXT = "employer_name"
TARGET_ENCODED = ("occupation_type", "organization_type", FREE_TEXT)
DUMMY_ENCODED = (
    "name_contract_type",
    "code_gender",
    "name_income_type",
    "name_housing_type",
    "region_rating_client",
)
CATEGORY_ORDERS = {
    "name_education_type": [
        "Primary",
        "Secondary",
        "Technical",
        "Graduate",
        "Postgraduate",
    ],
    "flag_own_car": ["N", "Y"],
}
SAMPLE_SIZES = (SAMPLE_SIZE, 500)


def impute_mean_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing and sentinel values for all applicants with training means and modes."""
    train = read_labelled(spark, folder)
    imputer = Imputer.fit(train, features(train), sentinels=UNKNOWN_CODES).save(
        get_output_location(spark, "impute_mean_mode")
    )
    return imputer.transform(union_new_applicants(train, folder, features(train)))


def impute_mean_constant(spark: SparkSession, folder: str) -> DataFrame:
    """Impute new applicants' numeric features with training means and string features with a constant label."""
    train = read_labelled(spark, folder)
    imputer = Imputer.fit(train, features(train), text_constant=REVIEW_LABEL)
    saved_imputer = imputer.save(get_output_location(spark, "impute_mean_constant"))
    return saved_imputer.transform(
        read_unlabelled(spark, folder).drop(APPLICATION_DATE)
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Impute new applicants' numeric features with exact training medians, which are robust to outliers."""
    train = read_labelled(spark, folder)
    imputer = Imputer.fit(train, numeric_features(train), center="median").save(
        get_output_location(spark, "impute_median")
    )
    return imputer.transform(
        read_unlabelled(spark, folder).select(CUSTOMER_KEY, *imputer.numbers)
    )


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale numeric features for all applicants using the training median and interquartile range."""
    train = read_labelled(spark, folder)
    scaler = Scaler.fit_robust(train, numeric_features(train)).save(
        get_output_location(spark, "robust_scale")
    )
    return scaler.transform(
        union_new_applicants(train, folder, numeric_features(train))
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize numeric features for all applicants using the training mean and standard deviation."""
    train = read_labelled(spark, folder)
    scaler = Scaler.fit_standard(train, numeric_features(train)).save(
        get_output_location(spark, "standard_scale")
    )
    return scaler.transform(
        union_new_applicants(train, folder, numeric_features(train))
    )


def onehot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Write one-hot encoded categorical features for all applicants and return each feature's active slot."""
    train = read_labelled(spark, folder)
    output = get_output_location(spark, "onehot_encode")
    categorical_cols = text_columns(train, columns_except(train, [FREE_TEXT]))
    encoder = OneHotEncoder.fit(train, categorical_cols).save(output / "encoder")
    applicants = union_new_applicants(train, folder, categorical_cols)
    (output / "encoded").write_table(encoder.transform(applicants))
    long_df = melt(
        encoder.to_slots(applicants),
        categorical_cols,
        "int",
        keep=["dataset", CUSTOMER_KEY],
        keep_nulls=True,
    )
    slots = with_feature_names(long_df, categorical_cols).withColumnRenamed(
        "value", "slot"
    )
    return slots.select(
        "dataset",
        CUSTOMER_KEY,
        "feature",
        "slot",
        encoder.label_of(F.col("slot")).alias("indicator"),
    )


def onehot_drop_first(spark: SparkSession, folder: str) -> DataFrame:
    """Dummy-encode the main categorical features for all applicants, dropping the first level for regression."""
    train = read_labelled(spark, folder)
    encoder = OneHotEncoder.fit(train, DUMMY_ENCODED, drop_first=True).save(
        get_output_location(spark, "onehot_drop_first")
    )
    indicators = (
        F.array(*map(column, encoder.columns)).cast("array<int>").alias("indicators")
    )
    return encoder.transform(union_new_applicants(train, folder, DUMMY_ENCODED)).select(
        "dataset", CUSTOMER_KEY, indicators
    )


def ordinal_encode(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Encode ordinal features for all applicants. Flag rows with other values as rejected, or fail if ``strict``."""
    applicants = union_new_applicants(
        read_labelled(spark, folder), folder, CATEGORY_ORDERS
    )
    encoded = OrdinalEncoder(CATEGORY_ORDERS, strict).transform(applicants)
    return encoded.selectExpr(
        "dataset",
        CUSTOMER_KEY,
        "name_education_type AS education_code",
        "flag_own_car AS own_car_code",
        "name_education_type IS NULL OR flag_own_car IS NULL AS rejected",
    )


def target_encode_smoothed(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode high-cardinality features for all applicants with the smoothed default rate."""
    train = read_labelled(spark, folder)
    output = get_output_location(spark, "target_encode_smoothed")
    imputer = Imputer.fit(train, TARGET_ENCODED).save(output / "modes")
    encoder = TargetEncoder.fit(imputer.transform(train), TARGET_ENCODED, TARGET).save(
        output / "encoder"
    )
    return encoder.transform(
        imputer.transform(union_new_applicants(train, folder, TARGET_ENCODED))
    )


def target_encode_cross_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode with five-fold cross-fitting so that a row's label never leaks into its own encoding."""
    train = read_labelled(spark, folder)
    output = get_output_location(spark, "target_encode_cross_fit")
    imputer = Imputer.fit(train, TARGET_ENCODED).save(output / "modes")
    fold = F.pmod(CUSTOMER_KEY, F.lit(NUM_FOLDS))
    encoder = TargetEncoder.fit(
        imputer.transform(train),
        TARGET_ENCODED,
        TARGET,
        variance_blend,
        fold,
        NUM_FOLDS,
    )
    applicants = imputer.transform(union_new_applicants(train, folder, TARGET_ENCODED))
    return encoder.save(output / "encoder").transform(
        applicants, F.when(F.col("dataset") == TRAIN, fold)
    )


def prepare_model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training and scoring matrices and report how each new applicant's features were prepared."""
    new_applicants = read_unlabelled(spark, folder)
    output = get_output_location(spark, "prepare_model_matrix")
    preparation = Matrix.prepare(
        read_labelled(spark, folder).withColumn("split", F.lit(TRAIN)), output
    ).preparation
    (output / "scoring_matrix").write_table(preparation.transform(new_applicants))
    return preparation.explain(new_applicants)


def sample_fixed_size(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible sample of previous applications for each of ``SAMPLE_SIZES``."""
    previous_df = read_raw(spark, folder, "previous_application").select(
        LOAN_KEY, CUSTOMER_KEY, "days_decision", "amt_credit"
    )
    samples = run_concurrently(
        spark,
        [partial(sample_exactly, previous_df, LOAN_KEY, size) for size in SAMPLE_SIZES],
    )
    return union_with_label(
        dict(zip(SAMPLE_SIZES, samples, strict=True)), "sample_size"
    )


def holdout_split_with_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out 30% of the labelled applicants and assign the rest to five stratified folds."""
    applicants = with_holdout(
        read_labelled(spark, folder).select(CUSTOMER_KEY, TARGET), CUSTOMER_KEY
    )
    return with_folds(applicants, CUSTOMER_KEY, TARGET, among=F.col("split") == TRAIN)
