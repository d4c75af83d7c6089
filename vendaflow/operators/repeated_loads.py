"""Loads that repeat an earlier one, and sales without what they repeat.

A load is what one file brought in for a tenant.  Hashes of the items show which
loads share none with another; these repeat nothing and are set aside first.  If
nine tenths of a load's items are also in another load, then of its rarest tenth
and one more item at least one is.  So only these few items are looked up to find
candidate pairs, however often the common items occur; the candidates are then
counted in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vendaflow.functions.numeric import money_sum
from vendaflow.schemas import TENANT
from vendaflow.session import materialize

ITEM = ["CompanyCode", "OrderNumber", "Product", "Amount"]
LOAD = [TENANT, "file_id"]

# Lists of more loads (some 20 bytes each) are joined by a shuffle instead of
# being sent to every task.
BROADCAST_MAX_LOADS = 500_000


def _same_item(left: str, right: str):
    same = F.col(f"{left}.{TENANT}") == F.col(f"{right}.{TENANT}")
    for name in ITEM:
        same = same & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return same


def _listed(loads: DataFrame) -> DataFrame:
    """``loads`` for joins with the sales, which are then not shuffled if the loads are few."""
    loads = materialize(loads)
    return F.broadcast(loads) if loads.count() <= BROADCAST_MAX_LOADS else loads


def sharing_loads(sales: DataFrame) -> DataFrame:
    """Loads with an item that another load of the tenant has too.

    Equal items have equal hashes, so none is missed; unlike items with the same
    hash can only list a load too many.  A load is left out if all its lines have
    hashes that occur in no other load."""
    hashes = (sales.groupBy(TENANT, F.xxhash64(*ITEM).alias("_hash"))
              .agg(F.min("file_id").alias("file_id"), F.max("file_id").alias("_last"), F.count("file_id").alias("n")))
    alone = hashes.where(F.col("file_id") == F.col("_last")).groupBy(*LOAD).agg(F.sum("n").alias("n_alone"))
    lines = sales.groupBy(*LOAD).agg(F.count(F.lit(1)).alias("n_lines"))
    return (lines.join(alone, LOAD, "left")
            .where(F.coalesce("n_alone", F.lit(0)) < F.col("n_lines")).select(*LOAD))


def load_items(sales: DataFrame) -> DataFrame:
    """Distinct items of every load that shares any, with their lines, and the load's time and size."""
    sales = sales.join(_listed(sharing_loads(sales)), LOAD, "left_semi")
    items = materialize(sales.groupBy(*LOAD, *ITEM).agg(
        F.count(F.lit(1)).alias("n_lines"), money_sum("Total").alias("total"), F.min("loaded_at").alias("_at")))
    loads = items.groupBy(*LOAD).agg(F.min("_at").alias("loaded_at"), F.count(F.lit(1)).alias("n_items"),
                                     F.sum("n_lines").alias("load_lines"))
    return materialize(items.drop("_at").join(loads, LOAD))


def repeated_items(items: DataFrame) -> DataFrame:
    """Items of loads that repeat an earlier load and are also in that load,
    with ``first_file_id``, the earlier load that shares most of them."""
    spread = items.groupBy(TENANT, *ITEM).agg(F.count(F.lit(1)).alias("n_loads"))
    rarest = Window.partitionBy(*LOAD).orderBy("n_loads", *ITEM)
    probes = (items.alias("i").join(spread.alias("s"), _same_item("i", "s")).select("i.*", "n_loads")
              .withColumn("_rank", F.row_number().over(rarest))
              .where((F.col("_rank") <= F.floor(F.col("n_items") / 10) + 1) & (F.col("n_loads") > 1)))
    earlier = F.struct("a.loaded_at", "a.file_id") < F.struct("b.loaded_at", "b.file_id")
    pairs = (probes.alias("b").join(items.alias("a"), _same_item("b", "a") & earlier)
             .select(f"b.{TENANT}", "b.file_id", F.col("a.file_id").alias("first_file_id")).distinct())
    shared = materialize(
        items.join(pairs, LOAD).alias("b")
        .join(items.alias("a"), _same_item("b", "a") & (F.col("a.file_id") == F.col("b.first_file_id")))
        .select("b.*", F.col("a.loaded_at").alias("first_loaded_at")))
    best = (shared.groupBy(*LOAD, "first_file_id", "first_loaded_at", "n_items").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") * 10 >= F.col("n_items") * 9)
            .groupBy(*LOAD).agg(F.min(F.struct(-F.col("n"), "first_loaded_at", "first_file_id"))
                                .alias("_best"))
            .select(*LOAD, "_best.first_file_id"))
    return shared.join(best, [*LOAD, "first_file_id"])


def repeated_loads(repeated: DataFrame) -> DataFrame:
    """One row per load that repeats another, with the lines and money it repeats."""
    return repeated.groupBy(*LOAD, "first_file_id").agg(
        F.max("load_lines").alias("n_lines"), F.sum("n_lines").alias("n_repeated"),
        money_sum("total").alias("repeated_total")).select(
            *LOAD, "first_file_id", "n_lines", "n_repeated", "repeated_total")


def without_repeated(sales: DataFrame, repeated: DataFrame) -> DataFrame:
    """``sales`` without the lines that repeat an earlier load."""
    loads = _listed(repeated.select(*LOAD).distinct())
    kept = sales.join(loads, LOAD, "left_semi").alias("s").join(
        repeated.alias("r"), _same_item("s", "r") & (F.col("s.file_id") == F.col("r.file_id")), "left_anti")
    return sales.join(loads, LOAD, "left_anti").unionByName(kept.select(*sales.columns))
