"""Rating stream: keep the latest rating per (user, item) current."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.ratings.jobs import RATING_COLUMNS, RATING_SCHEMA, rating_table
from quarry.session import fresh_dir
from quarry.streaming.batches import replay_table, run


def start_rating_upsert(ratings: DataFrame, table_path: str, checkpoint: str,
                        once: bool = True):
    """Merge every micro-batch into the latest-wins rating table.

    Rows with a rating outside 1-5 are skipped.  The merge keeps the greater
    (rated_at, rating), so a late-arriving older rating never overwrites a
    newer one, and a batch replayed after a restart changes nothing.
    """
    table = rating_table(ratings.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.where(F.col("rating").between(1, 5)).select(*RATING_COLUMNS))

    return run(ratings.writeStream.foreachBatch(merge), checkpoint, once)


def stream_rating_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ratings feed into the current-rating table and return it."""
    base = fresh_dir(spark, "streams", "rating_upsert")
    stream = replay_table(spark, data_dir, "user_ratings", RATING_SCHEMA)
    start_rating_upsert(stream, f"{base}/table", f"{base}/checkpoint")
    return rating_table(spark, f"{base}/table").current()
