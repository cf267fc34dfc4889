"""Training data jobs: feature assembly, encoding, train/test splits and class rebalancing."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regulars.churn import augmentation, evaluation, splits
from regulars.churn.inputs import (
    CATEGORICAL_FEATURES,
    LOG_SCALED_FEATURES,
    NUMERIC_FEATURES,
)
from regulars.operators import encoding
from regulars.operators.checks import require_finite
from regulars.operators.linear import variance_inflation
from regulars.operators.scaling import fit_standard_scaler
from regulars.plans.analysis import Analysis
from regulars.settings import DEFAULTS, Settings
from regulars.sources.outputs import Output
from regulars.sources.scratch import materialise


def churn_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the labelled training set with the features available to churn models.

    Each paying repeat customer with an account has eight numeric and seven categorical features.
    The last order date is included only for splitting.
    """
    customers = Analysis(spark, data_dir, settings).training_set
    check_finite = partial(require_finite, columns=[*NUMERIC_FEATURES, "churn"])
    return Output.named(spark, output_dir, "training_set").save_table(
        customers, check=check_finite
    )


def model_feature_vif(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the unscaled numeric features by variance inflation factor (VIF).

    The regressions have no intercept, so features that merely share a large mean also inflate
    each other's VIF.
    """
    return variance_inflation(
        Analysis(spark, data_dir, settings).training_set, NUMERIC_FEATURES
    )


def single_feature_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each numeric feature as a standalone churn score, as a baseline for the models.

    Lower values are treated as higher risk, so a ROC AUC below 0.5 means that the relationship is
    reversed.
    """
    return evaluation.input_baselines(Analysis(spark, data_dir, settings).training_set)


def demographic_one_hot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """One-hot encode the demographics of labelled customers and save the slot mapping.

    Each customer has seven of `width` slots set. Null is a separate category, and matching is
    sensitive to case and whitespace.
    """
    customers = materialise(
        Analysis(spark, data_dir, settings).training_set, "training_set"
    )
    slots = encoding.fit_one_hot_slots(customers, CATEGORICAL_FEATURES)
    saved_slots = Output.named(spark, output_dir, "demographic_slots").save_table(slots)
    return encoding.encode(customers, "user_id", CATEGORICAL_FEATURES, saved_slots)


def log_scaled_model_inputs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Log-transform and standardise numeric features, fitting only on data before the cutoff.

    The same scaler is applied to both splits and saved as `input_scaler`. Test users never leak
    into its statistics.
    """
    customers = materialise(_split_by_date(spark, data_dir, settings), "training_set")
    scaler = fit_standard_scaler(
        customers.filter("split = 'train'"), NUMERIC_FEATURES, LOG_SCALED_FEATURES
    )
    Output.named(spark, output_dir, "input_scaler").save_report(asdict(scaler))
    return scaler.transform(customers, ["user_id", "split", "churn"])


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split labelled customers by last order date and write them partitioned by split.

    The label also depends on the last order, so check `class_balance` before training on this
    split.
    """
    customers = _split_by_date(spark, data_dir, settings)
    with Output.named(spark, output_dir, "temporal_split").publish() as version:
        customers.write.partitionBy("split").parquet(version.folder)
    saved_df = spark.read.schema(customers.schema).parquet(version.folder)
    return saved_df.select("user_id", "last_order_date", "churn", "split")


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the class distribution and class weight, overall and for each temporal split.

    `class_ratio` is the weight that balances the churned class against the non-churned class.
    """
    return splits.summarise_class_balance(_split_by_date(spark, data_dir, settings))


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Hold out a reproducible random 20% of labelled customers, stratified by churn label.

    The assignment depends only on user ids, labels and the seed. All churn models use this split.
    """
    return Analysis(spark, data_dir, settings).split_customers.select(
        "user_id", "churn", "split"
    )


def rebalanced_training_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Balance the training split by oversampling the minority class.

    Returns one row per customer and copy. Minority copy counts differ by at most one, and test
    users appear once.
    """
    return augmentation.oversample_minority(
        Analysis(spark, data_dir, settings).split_customers
    )


def interpolated_minority_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Balance the training split by SMOTE-style interpolation between minority class neighbours.

    Returns only the new rows, each with its two source training users and the interpolation
    `weight` of the second.
    """
    customers = Analysis(spark, data_dir, settings).split_customers
    return augmentation.interpolate_minority(customers, settings.seed)


def synthetic_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Generate three synthetic customers per training user and save them with the real ones.

    Returns the synthetic rows, which follow each class's feature distribution. The class
    distribution is saved as `augmentation_report`.
    """
    customers = Analysis(spark, data_dir, settings).split_customers
    synthetic_df = augmentation.synthesise(customers, settings.seed)
    combined_df = augmentation.union_real_and_synthetic(synthetic_df, customers)
    saved_df = Output.named(spark, output_dir, "augmented_training_rows").save_table(
        combined_df
    )
    class_distribution = augmentation.class_distribution_by_origin(saved_df)
    Output.named(spark, output_dir, "augmentation_report").save_report(
        class_distribution
    )
    return saved_df.filter("origin = 'synthetic'").select(*synthetic_df.columns)


def _split_by_date(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    customers = Analysis(spark, data_dir, settings).training_set
    return splits.split_by_date(customers, settings.split_cutoff)
