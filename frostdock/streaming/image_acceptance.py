"""Rolling seven-day acceptance rate of automated case counts, per plant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostdock.functions.measures import percent_or_null
from frostdock.plans.images.reports import (
    is_count_accepted,
    is_count_rejected,
    is_white_pallet,
)
from frostdock.sources.tables import StoredTable, month_partition_expr
from frostdock.streaming.batches import start_upsert_stream


def start(analyses: DataFrame, output: str, every: str | None = None) -> StreamingQuery:
    """Stream sliding-window metrics to the table at ``output``. ``window_end`` is inclusive."""
    counts_df = analyses.groupBy(
        "plant_id", F.window("created_date", "7 days", "1 day")
    ).agg(
        F.count("*").alias("analyses"),
        F.count_if(is_white_pallet()).alias("white_pallets"),
        F.count_if(is_count_accepted()).alias("accepted"),
        F.count_if(is_count_rejected()).alias("rejected"),
    )
    metrics_df = counts_df.select(
        "plant_id",
        F.date_sub(F.to_date("window.end"), 1).alias("window_end"),
        "analyses",
        "white_pallets",
        "accepted",
        "rejected",
        percent_or_null("accepted", F.col("accepted") + F.col("rejected")).alias(
            "accepted_pct"
        ),
    )
    return start_upsert_stream(
        metrics_df,
        ["plant_id", "window_end"],
        [month_partition_expr("window_end")],
        output,
        every,
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    return StoredTable(spark, output).read()
