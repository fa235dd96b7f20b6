"""Streaming job that applies keyed corrections to an existing warehouse."""

from pyspark.sql import DataFrame

from shelfmart.operators.trail import FACT_TRAIL
from shelfmart.plans.corrections import correct_facts
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import FACT_STAGING
from shelfmart.streaming.job import StreamJob


class FactCorrections(StreamJob):
    """Applies staged facts as their files land. The result is the audit trail of replaced facts."""

    inputs = (FACT_STAGING,)
    store_type = Warehouse
    ignores_repeats = True

    def apply(self, batch_df: DataFrame) -> None:
        correct_facts(self.store, batch_df)

    def result(self) -> DataFrame:
        return self.store.read(FACT_TRAIL)
