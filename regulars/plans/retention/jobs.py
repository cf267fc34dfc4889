"""Jobs for the end-to-end retention pipeline, its reports, and rescoring with saved models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from regulars.churn import evaluation, explanation, risk
from regulars.plans.analysis import Analysis
from regulars.plans.feeds.jobs import order_upsert
from regulars.plans.retention.mailing import MailRuns, SavedModels
from regulars.plans.retention.run import RetentionRun
from regulars.segments import maps, reports
from regulars.segments.model import paying_users
from regulars.session import run_concurrently
from regulars.settings import DEFAULTS, Settings
from regulars.sources.local import local_frame
from regulars.sources.outputs import Output
from regulars.sources.scratch import scratch_path


def retention_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full pipeline and export every labelled customer with segment and churn risk.

    Restarting an interrupted run reuses its completed stages.
    """
    return RetentionRun(spark, data_dir, output_dir, settings).finish()


def retention_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all segment, model and risk reports from a run's saved models and return row counts."""
    run = RetentionRun(spark, data_dir, output_dir, settings)
    users = paying_users(run.features)
    model, scores = run_concurrently(
        spark, lambda: run.segment_model, lambda: run.risk_scores
    )
    base_models = run.churn_model.base
    seed = settings.seed
    test_df = scores.filter("split = 'test'")
    labelled_df = model.assign(users).filter("churn IS NOT NULL")
    scored_df = labelled_df.join(
        test_df.select("user_id", "predicted_prob", "risk_level"), "user_id"
    )
    builders = {
        "segment_profile": partial(reports.feature_means, users, model),
        "vip_segment_score": partial(model.vip_scores, users),
        "segment_silhouette": partial(reports.silhouette, users, model, seed),
        "segment_davies_bouldin": partial(reports.davies_bouldin, users, model),
        "segment_projection": partial(maps.linear_map, users, model),
        "segment_neighbour_map": partial(maps.neighbour_map, users, model, seed),
        "model_comparison": partial(evaluation.compare_models, test_df),
        "model_class_report": partial(evaluation.report_by_model, test_df),
        "train_test_class_report": partial(evaluation.report_by_split, scores),
        "churn_precision_recall": partial(evaluation.precision_recall_curve, test_df),
        "churn_feature_importance": partial(
            explanation.permutation_importance, test_df, base_models, seed
        ),
        "churn_attributions": partial(
            explanation.attributions, test_df, base_models.trees
        ),
        "segment_risk_shares": partial(risk.shares_by_segment, scored_df, model),
        "risk_feature_profile": partial(risk.behaviour_by_level, scored_df),
        "risk_label_mix": partial(risk.labels_by_level, test_df),
        "risk_score_histogram": partial(risk.probability_histogram, scored_df),
        "churn_rate_by_attribute": partial(risk.churn_rates, labelled_df),
        "vip_churn_rate_by_attribute": partial(
            risk.churn_rates, labelled_df.filter("is_vip")
        ),
    }

    def write_report(name: str) -> tuple[str, int]:
        return name, run.stages.table(f"reports/{name}", builders[name]).count()

    row_counts = run_concurrently(
        spark, *(partial(write_report, name) for name in builders)
    )
    return local_frame(spark, row_counts, "report string, row_count bigint")


def score_current_customers(
    spark: SparkSession, data_dir: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the order feed and score all paying customers with the models saved in `output_dir`.

    No models are trained. Save them first by running either `retention_run`, or both
    `customer_segments` and `churn_risk_scores`.
    """
    models = SavedModels.load(spark, output_dir)
    analysis = Analysis(spark, data_dir, settings)
    return _save_scores(
        models, analysis, order_upsert(spark, data_dir, output_dir), output_dir
    )


def saved_model_rescore(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score current customers with the saved models, training them first if they are missing.

    Training uses only the raw exports and runs concurrently with the order feed upsert.
    """
    output_dir = output_dir or scratch_path(spark, "models")
    analysis = Analysis(spark, data_dir, settings)
    _, orders = run_concurrently(
        spark,
        partial(SavedModels.ensure, analysis, output_dir),
        partial(order_upsert, spark, data_dir, output_dir),
    )
    return _save_scores(
        SavedModels.load(spark, output_dir), analysis, orders, output_dir
    )


def retention_mail_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rescore all customers after each new order feed file and queue those at risk for email.

    No email is sent. Returns the full run log, with one row per feed file and customer. A customer
    is queued in `mail_outbox` once, in the first run in which they have an email address and mid or
    high risk. If the saved models are missing, they are trained on the raw exports only.
    """
    output_dir = output_dir or scratch_path(spark, "mailing")
    SavedModels.ensure(Analysis(spark, data_dir, settings), output_dir)
    return MailRuns(spark, data_dir, output_dir, settings).catch_up()


def _save_scores(
    models: SavedModels, analysis: Analysis, orders: DataFrame, output_dir: str
) -> DataFrame:
    scored_df = models.score(analysis, orders).select(
        "user_id",
        "total_sales_amount",
        "active_days",
        "segment",
        "predicted_prob",
        "risk_level",
    )
    return Output.named(analysis.spark, output_dir, "current_scores").save_table(
        scored_df
    )
