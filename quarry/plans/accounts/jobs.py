"""Jobs over versioned account exports (``accounts``).

The latest version of an account is the row with the greatest
``updated_at``, then the greatest ``sales`` (null lowest); any remaining tie
is settled by the other columns so the survivor is always the same row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.merge import LatestWinsTable
from quarry.operators.relational import distinct_rows, drop_columns, latest_per_key
from quarry.session import fresh_dir
from quarry.sources.files import read_table

ACCOUNT_COLUMNS = ["acct_id", "name", "sales", "discount", "state", "updated_at"]
ACCOUNT_SCHEMA = ("acct_id bigint, name string, sales double, discount double, "
                  "state string, updated_at timestamp_ntz")
LATEST_ORDER = ["updated_at", "sales"]


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accounts", ACCOUNT_COLUMNS)


def normalized_state(col: str = "state") -> Column:
    """State code without surrounding spaces, upper case; null stays null."""
    return F.upper(F.trim(F.col(col)))


def latest_accounts(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["acct_id"], LATEST_ORDER)


def max_discount_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest discount per normalized state over every row."""
    return (accounts(spark, data_dir).groupBy(normalized_state().alias("state"))
            .agg(F.max("discount").alias("max_discount")))


def account_dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: its latest version."""
    return latest_accounts(accounts(spark, data_dir))


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account with the period in which it held; the
    latest one is open (``valid_to`` null)."""
    versions = latest_per_key(accounts(spark, data_dir), ["acct_id", "updated_at"],
                              ["sales", "discount", "state", "name"])
    later = F.lead("updated_at").over(Window.partitionBy("acct_id").orderBy("updated_at"))
    return versions.select("acct_id", "name", "sales", "discount", "state",
                           F.col("updated_at").alias("valid_from"), later.alias("valid_to"))


def account_drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts without the money columns, every row kept."""
    return drop_columns(accounts(spark, data_dir), "sales", "discount")


def account_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with fully repeated rows removed."""
    return distinct_rows(accounts(spark, data_dir))


def state_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts and summed sales per normalized state, latest versions only."""
    latest = latest_accounts(accounts(spark, data_dir))
    return (latest.groupBy(normalized_state().alias("state"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.sum("sales").alias("total_sales")))


def account_table(spark: SparkSession, path: str) -> LatestWinsTable:
    """The current-state account table at ``path``."""
    return LatestWinsTable(spark, path, ["acct_id"], LATEST_ORDER, ACCOUNT_SCHEMA)


def account_latest_merge(spark: SparkSession, data_dir: str, path: str | None = None,
                         batches: int = 3) -> DataFrame:
    """Upsert the account versions into a current-state table.

    The export is merged in ``batches`` slices (by a hash of the row) and the
    first slice once more, which the latest-wins merge absorbs; the result is
    the table's current version.
    """
    table = account_table(spark, path or fresh_dir(spark, "tables", "accounts_current"))
    rows = accounts(spark, data_dir)
    slice_of = F.pmod(F.xxhash64(*ACCOUNT_COLUMNS), F.lit(batches))
    for b in [*range(batches), 0]:
        table.merge(rows.where(slice_of == b))
    return table.current()
