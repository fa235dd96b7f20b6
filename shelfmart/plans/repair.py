"""Repair the issues that the audits only report: orphaned keys and out-of-order versions."""

from datetime import date

from shelfmart.functions.dates import is_in_dates
from shelfmart.operators import repair
from shelfmart.operators.constraints import integrity_report
from shelfmart.operators.detail import SKU_DAILY_METRICS
from shelfmart.plans.loading import raise_for_findings, rebuild_versions
from shelfmart.plans.metrics_table import build_metrics, refresh_metrics
from shelfmart.plans.warehouse import Warehouse
from shelfmart.schemas import FACT_PRICE_DAILY, SKU_DATE_KEY
from shelfmart.sources.keys import KeyFilter
from shelfmart.sources.scratch import materialize, materialize_with_dates, scratch_scope

REPAIR_QUARANTINE = "unrepairable_facts"

# Rules that must pass after a repair. Versions of SKUs without facts are left as is, even if invalid.
_REPAIRABLE_RULES_FILTER = """
    rule IN ('duplicate_product_key', 'duplicate_category_key', 'duplicate_sku_collection_date')
    OR table_name = 'fact_price_daily' AND rule IN ('unknown_product', 'unknown_category')"""


def repair_warehouse(warehouse: Warehouse) -> list[date]:
    """Rebuild product history from the facts, relink them and return the repaired dates.

    Facts with no resolvable version or category are quarantined, and their date partitions are
    rewritten without them. Otherwise only relinked facts and changed histories are written, and
    only a fact's two foreign keys change. The repair commits only if keys are unique and no fact
    has an orphaned key. Rerunning it writes nothing.
    """
    with scratch_scope(), warehouse.transaction():
        facts, products, categories = warehouse.star()
        facts_with_versions, quarantine_dates = materialize_with_dates(
            repair.with_source_versions(facts, products, categories),
            "reason IS NOT NULL",
        )
        version_runs = materialize(
            repair.assign_version_runs(facts_with_versions.where("reason IS NULL"))
        )
        rebuilt_versions = rebuild_versions(
            warehouse, repair.get_version_starts(version_runs, products), products
        )
        affected_skus = KeyFilter.of(
            repair.relink_facts(
                repair.get_distinct_run_keys(version_runs), rebuilt_versions
            ).where("moved")
        )
        relinked_facts = repair.relink_facts(
            affected_skus.narrow(version_runs), rebuilt_versions
        )

        if quarantine_dates:
            unrepairable_facts = facts_with_versions.where("reason IS NOT NULL").select(
                *facts.columns, "reason"
            )
            warehouse.quarantine(REPAIR_QUARANTINE, unrepairable_facts)
            is_quarantine_date = is_in_dates("collection_date", quarantine_dates)
            remaining_facts = repair.relink_facts(
                version_runs.where(is_quarantine_date), rebuilt_versions
            )
            warehouse.replace(FACT_PRICE_DAILY, remaining_facts, quarantine_dates)
            relinked_facts = relinked_facts.where(~is_quarantine_date)
        # A patch supersedes every row for its SKU and date, so it must include a fact's duplicates.
        fact_updates, patch_dates = materialize_with_dates(
            relinked_facts.join(
                relinked_facts.where("moved"), SKU_DATE_KEY, "left_semi"
            )
        )
        if patch_dates:
            warehouse.patch(FACT_PRICE_DAILY, fact_updates)

        raise_for_findings(
            integrity_report(warehouse.read).where(_REPAIRABLE_RULES_FILTER)
        )
        if quarantine_dates and warehouse.has(SKU_DAILY_METRICS):
            build_metrics(warehouse)
        else:
            refresh_metrics(warehouse, fact_updates, patch_dates)
    return sorted([*quarantine_dates, *patch_dates])
