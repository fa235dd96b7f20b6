"""Idempotent warehouse loads. Each runs in one transaction, and a rerun changes no rows.

``load_day`` appends to product history, so it processes only one day of data. ``load_history``
accepts items of any date and rebuilds the history of their SKUs. ``restate_facts`` upserts facts
that already have surrogate keys. ``load_increment`` handles micro-batches and reads only the
existing rows for their SKUs. All of them write only new or changed facts and versions.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.operators import versions
from shelfmart.operators.constraints import check_staged_facts, integrity_report
from shelfmart.operators.dimensions import (
    calendar_rows,
    unseen_categories,
    with_category_key,
)
from shelfmart.operators.items import INGEST_ORDER, rejected_items, deduplicate_items
from shelfmart.operators.rows import collect_distinct_dates, get_latest_by_key, upsert
from shelfmart.parallel import run_in_parallel
from shelfmart.plans.metrics_table import refresh_metrics
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import (
    DIM_CATEGORY,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_PRICE_DAILY,
    SKU_DATE_KEY,
)
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import (
    materialize,
    materialize_with_dates,
    materialize_with_metrics,
    scratch_scope,
)
from shelfmart.sources.tables import StarSchema, create_single_row_df

logger = logging.getLogger(__name__)

# Returns the deduplicated items for the given SKUs and dates, including the current batch.
DedupedItemLookup = Callable[[KeyFilter, Collection[date]], DataFrame]


class IntegrityError(Exception):
    """Raised when a load would commit duplicate keys, orphaned keys or not-null violations."""


@dataclass(frozen=True)
class Batch:
    """Collected items, their deduplication ordering columns (last wins) and quarantine name."""

    items: DataFrame
    order: Sequence[str] = INGEST_ORDER
    source: str = "observations"


@dataclass(frozen=True)
class LoadCounts:
    """Input and accepted item counts. Both include duplicate and superseded items."""

    rows_in: int = 0
    rows_loaded: int = 0

    @property
    def rows_rejected(self) -> int:
        return self.rows_in - self.rows_loaded


def load_day(warehouse: Warehouse, batch: Batch, run_date: date) -> LoadCounts:
    """Load items as the facts for ``run_date``, overriding their own collection date.

    An item whose title or category differs from its SKU's current version closes that version
    and opens a new one (SCD Type 2), so use ``load_history`` for dates older than the existing
    versions. Existing facts that are not in the batch are preserved.
    """
    items = batch.items.withColumn("collection_date", F.lit(run_date))
    with scratch_scope(), warehouse.transaction():
        counts, deduped_items = _validate_and_deduplicate_items(warehouse, items, batch)
        compared_items = _merge_product_versions(
            warehouse, add_dimensions(warehouse, deduped_items, [run_date])
        )
        if run_date < max(warehouse.fact_dates(), default=run_date):
            logger.warning(
                "%s is older than the stored facts; a changed title or category will leave product "
                "versions out of order. Load past dates with backfill, or mend them with repair.",
                run_date,
            )
        new_versions = warehouse.read(DIM_PRODUCT).where(
            F.col("valid_from") == run_date
        )
        facts = compared_items.join(
            new_versions.select("sku", "product_key"), "sku", "left"
        ).withColumn("product_key", F.expr("if(opens, product_key, current_key)"))
        dates = [run_date]
        if run_date in warehouse.fact_dates():
            facts, dates = _find_changed_facts(
                warehouse, facts, dates, KeyFilter.of(deduped_items)
            )
        _upsert_facts(warehouse, _with_loaded_at(facts), dates)
    return counts


def load_history(
    warehouse: Warehouse, batch: Batch, verify: bool = False
) -> LoadCounts:
    """Load items of any date, including late-arriving and backdated ones.

    Rebuilds the versions of their SKUs in date order and re-keys the affected facts. Rows for
    other SKUs are not read. With ``verify``, the load commits only if the whole star schema
    passes its integrity checks.
    """
    with scratch_scope(), warehouse.transaction():
        counts, deduped_items = _validate_and_deduplicate_items(
            warehouse, batch.items, batch
        )
        observations = add_dimensions(
            warehouse, deduped_items, collect_distinct_dates(batch.items)
        )
        facts, products, categories = _read_star_for_skus(
            warehouse, KeyFilter.of(deduped_items)
        )
        timeline, dates = materialize_with_dates(
            versions.revised_timeline(observations, facts, products, categories),
            "changed",
        )
        rebuilt_versions = rebuild_versions(
            warehouse, timeline.where("opens"), products
        )
        _upsert_facts(
            warehouse,
            _with_loaded_at(
                _resolve_product_keys(timeline.where("changed"), rebuilt_versions)
            ),
            dates,
        )
        if verify:
            raise_for_findings(integrity_report(warehouse.read))
    return counts


def load_increment(
    warehouse: Warehouse,
    deduped_items: DataFrame,
    dates: Collection[date],
    sku_filter: KeyFilter,
    lookup_items: DedupedItemLookup,
) -> None:
    """Upsert facts from validated items for the given dates and SKUs, one per SKU and date.

    Most items match an existing version. If an item does not, its SKU's history is replayed from
    that item's date onward, so in-order arrivals read no earlier facts. Facts do not store the
    rating or URL, so the replay fetches the source items through ``lookup_items``.
    """
    with scratch_scope(), warehouse.transaction():
        observations = add_dimensions(warehouse, deduped_items, dates)
        products = warehouse.read(DIM_PRODUCT, keys=sku_filter)
        fact_entries, unmatched_dates = materialize_with_dates(
            versions.with_confirmed_version(observations, products),
            "valid_from IS NULL",
        )
        if unmatched_dates:
            unmatched_entries = fact_entries.where("valid_from IS NULL")
            replay_starts = unmatched_entries.groupBy("sku").agg(
                F.min("collection_date").alias("since")
            )
            replay_filter = KeyFilter.of(unmatched_entries)
            replay_dates = [
                day for day in warehouse.fact_dates() if day >= unmatched_dates[0]
            ]
            existing_facts = warehouse.read(
                FACT_PRICE_DAILY, replay_dates, replay_filter
            )
            items = lookup_items(replay_filter, {*unmatched_dates, *replay_dates})
            history = with_category_key(items, warehouse.read(DIM_CATEGORY))
            timeline = materialize(
                versions.replayed_timeline(
                    history, replay_starts, existing_facts, products
                )
            )
            version_starts = timeline.where("opens")
            key_floor = max(warehouse.highest_product_key(), warehouse.key_floor())
            warehouse.patch(
                DIM_PRODUCT, versions.open_versions(version_starts, products, key_floor)
            )
            fact_entries, dates = upsert(
                fact_entries, timeline.where("is_fact"), SKU_DATE_KEY
            ), {*dates, *replay_dates}
        keyed_facts = _resolve_product_keys(
            fact_entries, warehouse.read(DIM_PRODUCT, keys=sku_filter)
        )
        facts, dates = _find_changed_facts(warehouse, keyed_facts, dates, sku_filter)
        if dates:
            warehouse.upsert(
                FACT_PRICE_DAILY, _with_loaded_at(facts), dates, sku_filter
            )
        refresh_metrics(warehouse, facts, dates)


def rebuild_versions(
    warehouse: Warehouse, version_starts: DataFrame, products: DataFrame
) -> DataFrame:
    """Rebuild each SKU's full history from its version start rows, and write changed histories."""
    with warehouse.transaction():
        key_floor = max(warehouse.highest_product_key(), warehouse.key_floor())
        rebuilt_versions = materialize(
            versions.open_versions(version_starts, products, key_floor)
        )
        changed_versions = materialize(
            versions.changed_histories(rebuilt_versions, products)
        )
        if not changed_versions.isEmpty():
            warehouse.patch(DIM_PRODUCT, changed_versions)
    return rebuilt_versions


def raise_for_findings(report: DataFrame) -> None:
    """Raise ``IntegrityError`` if an ``integrity_report`` is not empty."""
    if findings := report.collect():
        raise IntegrityError(
            "; ".join("{}: {} ({})".format(*finding) for finding in findings)
        )


def merge_product_history(warehouse: Warehouse, batch: Batch) -> LoadCounts:
    """Merge a multi-day batch into the product dimension without writing facts.

    An item dated on or before its SKU's latest version would rewrite history. It is quarantined
    as ``backdated`` for ``load_history``.
    """
    with scratch_scope(), warehouse.transaction():
        counts, deduped_items = _validate_and_deduplicate_items(
            warehouse, batch.items, batch
        )
        latest_version_dates = (
            warehouse.read(DIM_PRODUCT)
            .groupBy("sku")
            .agg(F.max("valid_from").alias("latest"))
        )
        joined_items = deduped_items.join(latest_version_dates, "sku", "left")
        is_backdated = F.expr("coalesce(collection_date <= latest, false)")
        in_order_items = joined_items.where(~is_backdated)
        run_in_parallel(
            warehouse.spark,
            lambda: warehouse.quarantine(
                "backdated", joined_items.where(is_backdated).drop("latest")
            ),
            lambda: add_categories(warehouse, in_order_items),
        )
        _merge_product_versions(
            warehouse, with_category_key(in_order_items, warehouse.read(DIM_CATEGORY))
        )
    return counts


def restate_facts(warehouse: Warehouse, staged_facts: DataFrame) -> list[date]:
    """Upsert staged rows into the fact table and return the affected dates.

    Rows with a not-null violation or an unknown key are quarantined. Of the rest, the latest by
    ``stage_seq`` fully replaces the existing fact for its SKU and date.
    """
    with scratch_scope(), warehouse.transaction():
        return write_facts(
            warehouse, validate_and_deduplicate_facts(warehouse, staged_facts)
        )


def validate_and_deduplicate_facts(
    warehouse: Warehouse, staged_facts: DataFrame
) -> DataFrame:
    """Quarantine invalid staged facts and return the latest valid row per SKU and date."""
    checked_facts = check_staged_facts(staged_facts, warehouse.read)
    valid_facts = checked_facts.where("size(broken_rules) = 0").drop("broken_rules")
    _, deduped_facts = run_in_parallel(
        warehouse.spark,
        lambda: warehouse.quarantine(
            "fact_staging", checked_facts.where("size(broken_rules) > 0")
        ),
        lambda: materialize(
            get_latest_by_key(valid_facts, SKU_DATE_KEY, "stage_seq").drop("stage_seq")
        ),
    )
    return deduped_facts


def write_facts(warehouse: Warehouse, facts: DataFrame) -> list[date]:
    """Upsert keyed facts by SKU and date, and return their dates."""
    dates = collect_distinct_dates(facts)
    with warehouse.transaction():
        _upsert_facts(warehouse, facts, dates)
    return dates


def add_dimensions(
    warehouse: Warehouse, items: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Insert new dates and categories, and return the items with their ``category_key``."""
    with warehouse.transaction():
        run_in_parallel(
            warehouse.spark,
            lambda: add_dates(warehouse, dates),
            lambda: add_categories(warehouse, items),
        )
    return with_category_key(items, warehouse.read(DIM_CATEGORY))


def add_dates(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Insert any missing dates into the date dimension."""
    with warehouse.transaction():
        dim_date = warehouse.read(DIM_DATE)
        if new_dates := sorted(
            set(dates) - set(collect_distinct_dates(dim_date, "date_key"))
        ):
            date_list_df = create_single_row_df(
                warehouse.spark, dates=",".join(map(str, new_dates))
            )
            date_keys = date_list_df.selectExpr(
                "explode(CAST(split(dates, ',') AS array<date>)) AS date_key"
            )
            warehouse.replace(DIM_DATE, dim_date.unionByName(calendar_rows(date_keys)))


def add_categories(warehouse: Warehouse, items: DataFrame) -> None:
    """Insert new categories from validated items into the dimension. Existing keys never change."""
    with warehouse.transaction():
        dim_category = warehouse.read(DIM_CATEGORY)
        new_categories = unseen_categories(dim_category, items, warehouse.key_floor())
        if not new_categories.isEmpty():
            warehouse.replace(DIM_CATEGORY, dim_category.unionByName(new_categories))


def _validate_and_deduplicate_items(
    warehouse: Warehouse, items: DataFrame, batch: Batch
) -> tuple[LoadCounts, DataFrame]:
    """Deduplicate valid items and quarantine the rest, collecting row counts during each write."""
    items_with_counts = deduplicate_items(items, batch.order, counted=True)
    (deduped_items, metrics), rejected_count = run_in_parallel(
        warehouse.spark,
        lambda: materialize_with_metrics(
            items_with_counts, accepted="coalesce(sum(copies), 0)"
        ),
        lambda: warehouse.quarantine(batch.source, rejected_items(items)),
    )
    return LoadCounts(
        metrics["accepted"] + rejected_count, metrics["accepted"]
    ), deduped_items.drop("copies")


def _merge_product_versions(warehouse: Warehouse, observations: DataFrame) -> DataFrame:
    """Apply SCD Type 2 changes and return the observations compared with the pre-merge versions."""
    products = warehouse.read(DIM_PRODUCT)
    compared_items = materialize(versions.compare_with_current(observations, products))
    if not compared_items.where("opens").isEmpty():
        version_updates = versions.extend_history(
            products, compared_items, warehouse.key_floor()
        )
        warehouse.patch(DIM_PRODUCT, version_updates)
    return compared_items


def _read_star_for_skus(warehouse: Warehouse, sku_filter: KeyFilter) -> StarSchema:
    """Read the SKUs' facts and versions, plus any other SKU's versions those facts reference."""
    facts, products = (
        warehouse.read(table, keys=sku_filter)
        for table in (FACT_PRICE_DAILY, DIM_PRODUCT)
    )
    unmatched_keys = KeyFilter.of(
        facts.join(products, "product_key", "left_anti"), "product_key"
    )
    if unmatched_keys.buckets:
        products = products.unionByName(
            warehouse.read(DIM_PRODUCT, keys=unmatched_keys)
        )
    return StarSchema(facts, materialize(products), warehouse.read(DIM_CATEGORY))


def _resolve_product_keys(fact_entries: DataFrame, products: DataFrame) -> DataFrame:
    """Look up each fact's ``product_key`` by SKU and ``valid_from``."""
    product_keys = products.select(*versions.VERSION, "product_key")
    return fact_entries.select(*versions.FACT_ENTRY).join(
        product_keys, versions.VERSION
    )


def _find_changed_facts(
    warehouse: Warehouse,
    facts: DataFrame,
    dates: Collection[date],
    sku_filter: KeyFilter,
) -> tuple[DataFrame, list[date]]:
    """Return the new or changed facts and their dates."""
    existing_facts = warehouse.read(FACT_PRICE_DAILY, dates, sku_filter).drop(
        "loaded_at"
    )
    return materialize_with_dates(
        facts.select(*existing_facts.columns).subtract(existing_facts)
    )


def _with_loaded_at(facts: DataFrame) -> DataFrame:
    return facts.withColumn("loaded_at", F.lit(datetime.now(UTC)))


def _upsert_facts(
    warehouse: Warehouse, facts: DataFrame, dates: Collection[date]
) -> None:
    """Finish a batch load by writing only the given facts and refreshing materialized metrics."""
    if not set(dates).isdisjoint(warehouse.fact_dates()):
        warehouse.patch(FACT_PRICE_DAILY, facts)
    elif dates:
        warehouse.replace(FACT_PRICE_DAILY, facts)
    refresh_metrics(warehouse, facts, dates)
