"""Tests for Parquet encoding and compression of the wide metrics table."""

import pyarrow.parquet as pq

from shelfmart.operators.detail import SKU_DAILY_METRICS
from shelfmart.sources.store import TableStore
from tests.support.rows import day


def test_high_cardinality_prices_stay_dictionary_encoded(spark, tmp_path):
    exprs = dict.fromkeys(SKU_DAILY_METRICS.columns, "pmod(hash(id), 5000) / 100")
    exprs |= {"sku": "id", "collection_date": f"'{day(1)}'"}
    metrics = spark.range(40_000).selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    TableStore(spark, str(tmp_path)).replace(SKU_DAILY_METRICS, metrics)
    (path,) = tmp_path.rglob("part-*.parquet")
    metadata = pq.read_metadata(path)
    price_chunk = metadata.row_group(0).column(
        metadata.schema.names.index("current_price")
    )
    assert price_chunk.has_dictionary_page and price_chunk.compression == "ZSTD"
    assert price_chunk.total_compressed_size < 2.5 * metadata.num_rows
