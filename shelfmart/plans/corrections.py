"""Jobs that correct individual facts by key, with an audit trail of the replaced values.

A batch reads only the rows for its SKUs and product keys and writes only its own rows, so its cost
does not grow with the warehouse. This requires the store's native table layout, so run ``compact``
on adopted external tables first.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.constraints import check_staged_facts
from shelfmart.operators.rows import get_latest_by_key
from shelfmart.operators.trail import FACT_TRAIL, build_audit_trail
from shelfmart.parallel import run_in_parallel
from shelfmart.plans.metrics_table import refresh_metrics
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    FACT_STAGING,
    SKU_DATE_KEY,
    Table,
)
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import materialize_with_dates, scratch_scope


def correct_facts(warehouse: Warehouse, staged: DataFrame) -> None:
    """Apply a batch of staged facts in ``stage_seq`` order and append them to the audit trail.

    Facts, audit trail and any stored metrics are committed atomically. Rows already in the trail
    are skipped, so redelivering a batch is safe. Rows that violate a constraint are quarantined.
    Rows that arrive after a later write to the same key are quarantined as ``overtaken``.
    """
    with scratch_scope(), warehouse.transaction():
        batch, dates = materialize_with_dates(
            staged.select(*FACT_STAGING.columns).distinct()
        )
        sku_filter, product_filter = run_in_parallel(
            warehouse.spark,
            lambda: KeyFilter.of(batch),
            lambda: KeyFilter.of(batch, "product_key"),
        )

        def read_dimension(table: Table) -> DataFrame:
            return warehouse.read(
                table, keys=product_filter if table is DIM_PRODUCT else None
            )

        audit_trail = warehouse.read(FACT_TRAIL, dates, sku_filter)
        is_accepted = "size(broken_rules) = 0"
        checked, dates = materialize_with_dates(
            _filter_unapplied(check_staged_facts(batch, read_dimension), audit_trail),
            is_accepted,
        )
        warehouse.quarantine(FACT_STAGING.name, checked.where(f"NOT {is_accepted}"))
        if not dates:
            return
        writes = checked.where(is_accepted).drop("broken_rules")
        latest_writes = get_latest_by_key(writes, SKU_DATE_KEY, "stage_seq")
        history_dates = [day for day in warehouse.fact_dates() if day <= dates[-1]]
        audit_entries = build_audit_trail(
            writes, warehouse.read(FACT_PRICE_DAILY, history_dates, sku_filter)
        )
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.append(FACT_TRAIL, audit_entries),
            lambda: warehouse.patch(FACT_PRICE_DAILY, latest_writes, merge=False),
        )
        refresh_metrics(warehouse, latest_writes, dates)


def correct_in_batches(
    warehouse: Warehouse, staged: DataFrame, batch_starts: Sequence[int]
) -> None:
    """Process a backlog in batches, starting a new one at each ``stage_seq`` in ``batch_starts``.

    Each batch is committed before the next begins. Call this again to resume after an interruption.
    """
    for start_seq, end_seq in pairwise([None, *sorted(set(batch_starts)), None]):
        batch = (
            staged
            if start_seq is None
            else staged.where(F.col("stage_seq") >= start_seq)
        )
        correct_facts(
            warehouse,
            batch if end_seq is None else batch.where(F.col("stage_seq") < end_seq),
        )


def _filter_unapplied(checked: DataFrame, audit_trail: DataFrame) -> DataFrame:
    last_applied = audit_trail.groupBy(*SKU_DATE_KEY).agg(
        F.max("stage_seq").alias("applied_seq")
    )
    is_superseded = "stage_seq < applied_seq AND size(broken_rules) = 0"
    violations_expr = f"if({is_superseded}, array('overtaken'), broken_rules)"
    return (
        checked.join(audit_trail, "stage_seq", "left_anti")
        .join(last_applied, SKU_DATE_KEY, "left")
        .withColumn("broken_rules", F.expr(violations_expr))
        .select(*checked.columns)
    )
