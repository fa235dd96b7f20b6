"""Fault injection for testing how the daily job recovers from a mid-load failure."""

from pyspark.sql import DataFrame

from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import FACT_PRICE_DAILY, Table


class SimulatedOutageError(Exception):
    """Raised to abort a load during a recovery drill."""


class OutageWarehouse(Warehouse):
    """A warehouse that fails after writing dimensions and facts, but before committing them."""

    def _write(
        self, table: Table, df: DataFrame, suffix: str = "", gather: bool = True
    ) -> tuple[str, list[str]]:
        write_result = super()._write(table, df, suffix, gather)
        if table is FACT_PRICE_DAILY:
            raise SimulatedOutageError(f"drill: stopped before publishing {table.name}")
        return write_result
