"""Sequential numbering of archived pages within each collection date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.schemas import URL_DATE_KEY
from shelfmart.sources.scratch import materialize

# Pages are numbered in range buckets (``stretch``) of 2**20 consecutive ``page_seq`` values.
STRETCH_BITS = 20


def build_page_index(pages: DataFrame) -> DataFrame:
    """Return page metadata without bodies, numbered from 1 within each date by ``page_seq``.

    ``is_latest`` flags the latest copy of a URL on that date. To avoid sorting a whole date in one
    task, each range bucket is numbered separately and offset by the row count of earlier buckets.
    """
    metadata_cols = ["url", "status_code", "fetched_at"]
    metadata_df = materialize(
        pages.select(
            *("collection_date", "page_seq", *metadata_cols),
            F.length("html").cast("bigint").alias("html_chars"),
            F.shiftright("page_seq", STRETCH_BITS).alias("stretch"),
        )
    )
    bucket_cols = ["collection_date", "stretch"]
    running_count = F.sum("count").over(
        Window.partitionBy("collection_date").orderBy("stretch")
    )
    offsets_df = (
        metadata_df.groupBy(*bucket_cols)
        .count()
        .withColumn("shift", running_count - F.col("count"))
    )
    latest_df = metadata_df.groupBy(*URL_DATE_KEY).agg(
        F.max("page_seq").alias("latest_seq")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*bucket_cols).orderBy("page_seq")
    )
    return (
        metadata_df.withColumn("place", row_number)
        .join(offsets_df, bucket_cols)
        .join(
            latest_df.select("latest_seq"),
            F.col("page_seq") == F.col("latest_seq"),
            "left",
        )
        .selectExpr(
            *(
                "collection_date",
                "shift + place AS page_no",
                *metadata_cols,
                "html_chars",
            ),
            "latest_seq IS NOT NULL AS is_latest",
        )
    )
