"""Training, tuning, evaluating and explaining the churn models."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from regulars.churn import evaluation, explanation, stack
from regulars.churn.inputs import CATEGORICAL_FEATURES
from regulars.churn.network import NetModel
from regulars.churn.trees import TreeModel, TreeTrainer
from regulars.functions.formulas import double
from regulars.operators.checks import require_unique
from regulars.operators.encoding import fit_one_hot_slots
from regulars.plans.analysis import Analysis
from regulars.session import run_concurrently
from regulars.settings import DEFAULTS, Settings
from regulars.sources.outputs import Output


def churn_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save boosted trees on behaviour and demographics, and score each customer.

    Training uses balanced class weights, so probabilities are biased towards the minority class.
    Pass tuned hyperparameters in `settings.boost`.
    """
    analysis = Analysis(spark, data_dir, settings)
    Output.named(spark, output_dir, "boosted_trees").save_model(analysis.boosted_trees)
    return _predictions(analysis, analysis.boosted_trees)


def churn_neural_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a neural net on log-scaled behavioural features, and score each customer.

    The loss per epoch is logged and saved with the model. Pass tuned hyperparameters, including the
    decision threshold, in `settings.net`.
    """
    analysis = Analysis(spark, data_dir, settings)
    Output.named(spark, output_dir, "neural_net").save_model(analysis.neural_net)
    return _predictions(analysis, analysis.neural_net)


def churn_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save a random forest on behaviour and demographics, and score each customer.

    It needs very little tuning, which makes it a useful baseline for the other models.
    """
    analysis = Analysis(spark, data_dir, settings)
    train_data = analysis.training_side
    with TreeTrainer(
        train_data, settings.seed, settings.forest.max_indicators
    ) as trainer:
        forest = trainer.forest(settings.forest)
    Output.named(spark, output_dir, "random_forest").save_model(forest)
    return _predictions(analysis, forest)


def boosted_trees_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune boosted-tree hyperparameters for churn F1; save the best values and a refitted model.

    One row per trial, validated on 20% of the training users. The test set is not used.
    """
    analysis = Analysis(spark, data_dir, replace(settings, tune=True))
    best_params = {"boost": asdict(analysis.boost_settings)}
    Output.named(spark, output_dir, "best_boost_settings").save_report(best_params)
    Output.named(spark, output_dir, "tuned_boosted_trees").save_model(
        analysis.boosted_trees
    )
    return analysis.boost_trials.drop("min_split_gain")


def neural_net_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune the neural net's hyperparameters and decision threshold for macro F1.

    Saves the best values and a refitted model. One row per trial, validated on 20% of the training
    users. The test set is not used.
    """
    analysis = Analysis(spark, data_dir, replace(settings, tune=True))
    best_params = {"net": asdict(analysis.net_settings)}
    Output.named(spark, output_dir, "best_net_settings").save_report(best_params)
    Output.named(spark, output_dir, "tuned_neural_net").save_model(analysis.neural_net)
    return analysis.net_trials.drop("dropout")


def stack_out_of_fold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute both base models' out-of-fold predictions for each training user, using five folds.

    The meta-learner is trained on these rows because in-sample predictions are overly optimistic.
    """
    analysis = Analysis(spark, data_dir, settings)
    scores = stack.predict_out_of_fold(
        analysis.split_customers, *analysis.model_settings(), settings.seed
    )
    return Output.named(spark, output_dir, "out_of_fold").save_table(scores)


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train and save the stacked model, score all labelled customers and export the test scores.

    One row per labelled customer, with the boosted-tree, neural net and stacked model
    probabilities, and the stacked model's risk level.
    """
    analysis = Analysis(spark, data_dir, settings)
    scores = analysis.risk_scores
    require_unique(scores, "user_id", expected=analysis.split_customers.count())
    run_concurrently(
        spark,
        lambda: Output.named(spark, output_dir, "churn_model").save_model(
            analysis.churn_model
        ),
        lambda: Output.named(spark, output_dir, "test_scores").save_csv(
            analysis.test_scores
        ),
    )
    return scores.select("user_id", "split", "churn", *stack.SCORE_COLUMNS)


def decision_threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Choose the neural net's decision threshold by macro F1 on out-of-fold probabilities.

    One row per threshold from 30% to 70%, in steps of 1%. The test set is not used.
    """
    analysis = Analysis(spark, data_dir, settings)
    scores = stack.predict_net_out_of_fold(
        analysis.split_customers, analysis.net_settings, settings.seed
    )
    return evaluation.sweep_thresholds(scores, "net_prob")


def model_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the neural net, boosted trees and stacked model on the test set.

    One row per model, with confusion matrix counts and metrics at a threshold of 0.5.
    """
    return evaluation.compare_models(Analysis(spark, data_dir, settings).test_scores)


def model_class_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report per-class precision, recall and F1 for both base models and the stacked model."""
    return evaluation.report_by_model(Analysis(spark, data_dir, settings).test_scores)


def train_test_class_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the stacked model's per-class train and test metrics to detect overfitting."""
    return evaluation.report_by_split(Analysis(spark, data_dir, settings).risk_scores)


def churn_precision_recall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the stacked model's precision-recall curve and average precision on the test set.

    One row per distinct probability, to help choose how many customers a campaign should target.
    """
    return evaluation.precision_recall_curve(
        Analysis(spark, data_dir, settings).test_scores
    )


def churn_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features of both base models by permutation importance.

    One row per model and feature, with the decrease in F1 over ten permutations of the test set.
    """
    analysis = Analysis(spark, data_dir, settings)
    test_df = analysis.test_customers
    trees, net = run_concurrently(
        spark, lambda: analysis.boosted_trees, lambda: analysis.neural_net
    )
    return explanation.permutation_importance(
        test_df, stack.BaseModels(trees, net), settings.seed
    )


def churn_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute per-feature Shapley values for each test customer's boosted-tree prediction.

    One row per customer and feature. A customer's contributions and the base value sum to the
    log-odds of their predicted probability.
    """
    analysis = Analysis(spark, data_dir, settings)
    test_df = analysis.test_customers
    return explanation.attributions(test_df, analysis.boosted_trees)


def category_value_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank one-hot demographic features and numeric features by importance in the boosted trees.

    One row per numeric feature or indicator, with its permutation importance and mean absolute
    Shapley value on the test set. Pass tuned hyperparameters in `settings.boost`, or set
    `settings.tune` to run a search.
    """
    analysis = Analysis(spark, data_dir, settings)
    slots = fit_one_hot_slots(analysis.split_customers, CATEGORICAL_FEATURES)
    trees = analysis.boosted_trees
    return explanation.compute_feature_importance(
        analysis.test_customers, trees, slots, settings.seed
    )


def _predictions(analysis: Analysis, model: TreeModel | NetModel) -> DataFrame:
    prediction_expr = f"int(predicted_prob > {double(model.threshold)}) AS predicted"
    scored_df = model.score(analysis.split_customers, "predicted_prob")
    return scored_df.selectExpr(
        "user_id", "split", "churn", "predicted_prob", prediction_expr
    )
