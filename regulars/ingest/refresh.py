"""Incremental refresh of derived tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.customers import lifetime
from regulars.customers.lifetime import ChurnRule
from regulars.ingest.upserts import UpsertTable
from regulars.operators.dedup import last_row
from regulars.operators.joins import join_dimension
from regulars.sources.incremental import IncrementalTable
from regulars.sources.outputs import Output, Version
from regulars.sources.scratch import materialise


def init_lifetime_values(
    output: Output, order_export: DataFrame, rule: ChurnRule
) -> None:
    """Create the lifetime-value table from the order export if it does not already exist.

    The export corresponds to version 1 of the order table, regardless of any later merges.
    """
    if output.latest() is None:
        ltv = lifetime.lifetime_values(order_export, rule).selectExpr(
            "*", "churn AS previous_churn"
        )
        output.save_table(ltv, orders=1, rule=repr(rule))


def sync_lifetime_values(
    output: Output, orders: UpsertTable, rule: ChurnRule
) -> DataFrame:
    """Refresh the lifetime-value table to match the current version of the order table.

    Only users whose orders changed are re-aggregated; all others are just updated to the new
    reference date. `previous_churn` is the label before the last refresh that found changes. Falls
    back to a full recompute if the last synced version of the order table has expired.
    """
    target_version = orders.output.current()
    ltv_version = output.current()
    metadata = {"orders": target_version.number, "rule": repr(rule)}
    if ltv_version.notes == metadata:
        return output.load_table()
    synced_version = orders.output.version(ltv_version.notes["orders"])
    if synced_version:
        affected_users = _find_affected_users(orders, synced_version, target_version)
        stale_ltv = output.load_table().drop("previous_churn")
        ltv = _recompute_affected_users(
            stale_ltv, orders.read(target_version), affected_users, rule
        )
    else:
        ltv = lifetime.lifetime_values(orders.read(target_version), rule)
    previous_labels = output.load_table().selectExpr(
        "user_id", "churn AS previous_churn"
    )
    return output.save_table(ltv.join(previous_labels, "user_id", "left"), **metadata)


def _find_affected_users(
    orders: UpsertTable, from_version: Version, to_version: Version
) -> DataFrame:
    """Return the users in the change records, plus the previous owners of the changed orders."""
    changes = orders.batches_between(from_version, to_version)
    changed_keys = changes.select("order_no").distinct()
    previous_owners = orders.read(from_version).join(
        changed_keys, "order_no", "left_semi"
    )
    users = (
        changes.select("user_id").union(previous_owners.select("user_id")).distinct()
    )
    return materialise(
        users.selectExpr("user_id", "true AS affected"), "affected_users"
    )


def _recompute_affected_users(
    ltv: DataFrame, orders: DataFrame, affected_users: DataFrame, rule: ChurnRule
) -> DataFrame:
    # Unaffected users' orders aggregate into one null-key row, used only to find the latest date.
    flagged_orders = join_dimension(
        orders, affected_users, "user_id", spread_by="order_no"
    )
    masked_orders = flagged_orders.withColumn(
        "user_id", F.expr("if(affected, user_id, NULL)")
    )
    totals = materialise(lifetime.aggregate_order_totals(masked_orders), "user_totals")
    latest_date = lifetime.latest_date(totals, "last_order_date")
    unaffected_ltv = lifetime.with_recency(
        ltv.join(affected_users, "user_id", "left_anti"), latest_date, rule
    )
    return unaffected_ltv.unionByName(
        lifetime.compute_lifetime_values(totals, latest_date, rule)
    )


class RegionMappedOrders:
    """A table of clean orders whose regions are updated as the city-to-region map grows."""

    def __init__(self, output: Output):
        self._table = IncrementalTable(
            output, ["order_no"], lambda df: last_row(df, ["order_no"], "revision")
        )

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._table.exists()

    def store(self, clean_orders: DataFrame) -> None:
        """Overwrite the table with the given orders and their current regions."""
        self._table.replace(
            clean_orders.selectExpr("*", "0 AS revision"), {"revision": 0}
        )

    def read(self) -> DataFrame:
        """Return the orders with their current regions."""
        return self._table.read().drop("revision")

    def apply_map(self, region_map: DataFrame) -> DataFrame:
        """Update only the orders whose region differs from the map, and return those changes."""
        orders = self.read()
        regions = region_map.selectExpr("city", "region AS new_region")
        joined = join_dimension(orders, regions, "city", spread_by="order_no")
        changed_orders = materialise(
            joined.filter("NOT region <=> new_region"), "moved_orders"
        )
        if not changed_orders.isEmpty():
            revision = self._table.progress()["revision"] + 1
            updated = changed_orders.withColumn("region", F.col("new_region"))
            updated = updated.selectExpr(*orders.columns, f"{revision} AS revision")
            self._table.apply(updated, {"revision": revision})
        return changed_orders.selectExpr(
            "order_no", "city", "region AS old_region", "new_region"
        )
