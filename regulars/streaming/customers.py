"""Streaming jobs that maintain each customer's lifetime value and churn state."""

from pyspark.sql import DataFrame, SparkSession

from regulars.customers import lapses, lifetime
from regulars.customers.lifetime import ChurnRule
from regulars.streaming.base import StreamJob


class UserLifetime(StreamJob):
    """Maintains per-user order totals, from which lifetime value and churn are derived."""

    def __init__(
        self, spark: SparkSession, output_dir: str, rule: ChurnRule = ChurnRule()
    ):
        super().__init__(spark, output_dir)
        self.rule = rule
        self.totals = self.table("user_totals", ["user_id"], lifetime.merge_totals)

    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        self.totals.apply(lifetime.aggregate_order_totals(batch_df), progress)

    def result(self) -> DataFrame:
        """Return lifetime values, deriving recency on read so it is current for inactive users."""
        totals_df = self.totals.read()
        latest_date = lifetime.latest_date(totals_df, "last_order_date")
        return lifetime.compute_lifetime_values(totals_df, latest_date, self.rule)


class UserLapses(StreamJob):
    """Maintains each user's activity periods, each with the lapse that follows it.

    A batch rewrites the rows of the users who ordered in it. A late order extends a period, merges
    two or inserts one in between, which shortens, removes or splits the lapse that it falls in.
    Future lapses are stored in advance, so inactive users churn without a rewrite. A batch reads
    only the buckets that contain its users, so increase `buckets` for a large customer base.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rule: ChurnRule = ChurnRule(),
        buckets: int = 16,
    ):
        super().__init__(spark, output_dir)
        self.rule = rule
        self.lapses = self.table("lapses", ["user_id"], _latest_batch_rows, buckets)

    def process(self, batch_df: DataFrame, progress: dict[str, int]) -> None:
        periods_df = lapses.build_partial_activity_periods(batch_df, self.rule)
        if self.lapses.exists():
            existing_df = self.lapses.rows_for(batch_df)
            periods_df = periods_df.unionByName(existing_df.select(*periods_df.columns))
        updated_df = lapses.with_lapses(
            lapses.merge_activity_periods(periods_df, self.rule), self.rule
        )
        self.lapses.apply(
            updated_df.selectExpr("*", f"{progress['batch']}L AS batch"), progress
        )

    def result(self) -> DataFrame:
        """Return all lapses so far. A null `returned_on` marks a currently churned customer."""
        return lapses.filter_started_lapses(self.lapses.read())


def _latest_batch_rows(rows: DataFrame) -> DataFrame:
    """Return all rows from each user's latest batch."""
    flagged_df = rows.selectExpr(
        "*", "batch = max(batch) OVER (PARTITION BY user_id) AS is_current"
    )
    return flagged_df.filter("is_current").drop("is_current")
