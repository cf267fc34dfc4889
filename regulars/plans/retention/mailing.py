"""Score customers with saved models and queue retention emails after each order feed file."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regulars.churn.stack import ChurnModel
from regulars.customers.profiles import get_email_addresses
from regulars.ingest.feeds import LandedFeed
from regulars.ingest.upserts import UpsertTable
from regulars.plans.analysis import Analysis
from regulars.segments.model import SegmentModel
from regulars.settings import Settings
from regulars.sources import schemas
from regulars.sources.incremental import IncrementalTable
from regulars.sources.local import local_frame
from regulars.sources.outputs import Output
from regulars.sources.records import ORDER_RECORD
from regulars.sources.scratch import materialise, scratch_scope

_LOG_SCHEMA = """file_name string, user_id bigint, total_sales_amount double, active_days int, segment int,
          is_vip boolean, predicted_prob double, risk_level string, reachable boolean,
          queued boolean"""
_OUTBOX_COLUMNS = (
    "file_name",
    "user_id",
    "email",
    "segment",
    "is_vip",
    "predicted_prob",
    "risk_level",
)


class SavedModels(NamedTuple):
    """The segment and churn models saved in an output directory."""

    segment_model: SegmentModel
    churn_model: ChurnModel

    @classmethod
    def ensure(cls, analysis: Analysis, output_dir: str) -> None:
        """Train and save both models unless both already exist in `output_dir`."""
        outputs = [
            Output.named(analysis.spark, output_dir, name) for name in cls._fields
        ]
        if not all(output.latest() for output in outputs):
            for output, model in zip(outputs, analysis.fit_models()):
                output.save_model(model)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "SavedModels":
        """Load both models from `output_dir`."""
        return cls(
            Output.named(spark, output_dir, "segment_model").load_model(SegmentModel),
            Output.named(spark, output_dir, "churn_model").load_model(ChurnModel),
        )

    def score(
        self, analysis: Analysis, orders: DataFrame, accounts: DataFrame | None = None
    ) -> DataFrame:
        """Predict segment and churn risk for each paying customer in `orders`, without retraining.

        `accounts` overrides `analysis.profiles` and may contain additional columns.
        """
        accounts = analysis.profiles if accounts is None else accounts
        current_analysis = analysis.with_orders(
            materialise(orders.select(*schemas.ORDERS.names), "orders")
        )
        users = current_analysis.paying_users.join(accounts, "user_id", "left")
        return self.churn_model.score(
            self.segment_model.assign(users), analysis.settings.risk_levels
        )


class MailRuns:
    """Maintains a log of each run's scores and an outbox with one row per at-risk customer.

    Uses a separate order table so that a run never sees later feed files merged by another job.
    Each run commits to the outbox and then to the log. A run interrupted between the two commits is
    retried, which is safe because the outbox write is idempotent.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str, settings: Settings
    ):
        self._spark = spark
        self._analysis = Analysis(spark, data_dir, settings)
        self._models = SavedModels.load(spark, output_dir)
        self._feed = LandedFeed(spark, output_dir, "order_feed", ORDER_RECORD)
        self._orders = UpsertTable(
            Output.named(spark, output_dir, "mail_orders"), "order_no"
        )
        self._log = IncrementalTable(Output.named(spark, output_dir, "mail_log"))
        self.outbox = IncrementalTable(Output.named(spark, output_dir, "mail_outbox"))

    def catch_up(self) -> DataFrame:
        """Process each pending feed file in name order and return the full log."""
        self._orders.start_from(self._analysis.tables["food_orders"])
        self._feed.take(self._analysis.tables["order_feed"])
        if pending_files := sorted(
            self._feed.valid.progress().keys() - self._log.progress().keys()
        ):
            with scratch_scope(self._spark):
                self._run(pending_files)
        return (
            self._log.read()
            if self._log.exists()
            else local_frame(self._spark, [], _LOG_SCHEMA)
        )

    def _run(self, file_names: list[str]) -> None:
        # Build menus and accounts outside the per-file scratch scopes so all runs can reuse them.
        shared_analysis = self._analysis.with_orders(
            self._analysis.tables["food_orders"]
        )
        emails = get_email_addresses(self._analysis.tables["app_users"])
        accounts = materialise(
            shared_analysis.profiles.join(emails, "user_id"), "accounts"
        )
        for file_name in file_names:
            with scratch_scope(self._spark):
                self._orders.merge_drops(self._feed, through=file_name)
                self._record(
                    file_name,
                    self._models.score(shared_analysis, self._orders.read(), accounts),
                )

    def _record(self, file_name: str, scores: DataFrame) -> None:
        run_df = (
            scores.withColumn("file_name", F.lit(file_name))
            .join(
                self._queued_before(file_name).withColumn("mailed", F.lit(True)),
                "user_id",
                "left",
            )
            .selectExpr(
                *_OUTBOX_COLUMNS,
                "total_sales_amount",
                "active_days",
                "email IS NOT NULL AS reachable",
                "reachable AND risk_level != 'low' AND mailed IS NULL AS queued",
            )
        )
        run_df = materialise(run_df, "mail_run")
        self.outbox.apply(
            run_df.filter("queued").select(*_OUTBOX_COLUMNS), {file_name: 1}
        )
        self._log.apply(
            run_df.select(*StructType.fromDDL(_LOG_SCHEMA).names), {file_name: 1}
        )

    def _queued_before(self, file_name: str) -> DataFrame:
        if not self.outbox.exists():
            return local_frame(self._spark, [], "user_id bigint")
        return (
            self.outbox.read().filter(F.col("file_name") != file_name).select("user_id")
        )
