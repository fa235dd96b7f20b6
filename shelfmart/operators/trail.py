"""Audit trail recording the state of the facts just before each keyed write is applied."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.schemas import FACT_PRICE_DAILY, SKU_DATE_KEY, Table
from shelfmart.sources.scratch import materialize

FACT_TRAIL = Table(
    "fact_trail",
    {
        "stage_seq": "bigint",
        "sku": "string",
        "collection_date": "date",
        "action": "string",
        "changed_columns": "string",
        "current_price": "double",
        "old_price": "double",
        "prior_date": "date",
        "prior_price": "double",
    },
    date_column="collection_date",
    lookup_keys=["sku"],
)

COMPARED_COLUMNS = [
    column
    for column in FACT_PRICE_DAILY.columns
    if column not in (*SKU_DATE_KEY, "loaded_at")
]

# Writes to the same fact are sorted in buckets of 2**20 consecutive ``stage_seq`` values.
STRETCH_BITS = 20


def build_audit_trail(writes: DataFrame, existing: DataFrame) -> DataFrame:
    """Build a ``FACT_TRAIL`` row per write, as if writes were applied in ``stage_seq`` order.

    ``existing`` must contain the facts for the written SKUs up to the written dates. Each write
    needs an as-of lookup on its own date and on its SKU's previous date. Lookup rows are sorted
    with the existing facts and writes for that date, so each resolves to the fact preceding it.
    """
    fact = F.struct(*COMPARED_COLUMNS).alias("fact")
    incoming = writes.select(*SKU_DATE_KEY, "stage_seq", fact)
    existing = existing.select(*SKU_DATE_KEY, fact)
    lookup_dates = F.array_compact(F.array("collection_date", "prior_date"))
    lookups = _with_prior_date(writes, _union_by_name(incoming, existing)).select(
        "sku",
        F.explode(lookup_dates).alias("collection_date"),
        "stage_seq",
        F.struct("collection_date", "prior_date", *COMPARED_COLUMNS).alias("write"),
    )
    is_write_date = "collection_date = write.collection_date"
    resolved = (
        _with_asof_fact(materialize(_union_by_name(incoming, lookups)), existing)
        .where("write IS NOT NULL")
        .groupBy("stage_seq", "sku")
        .agg(
            F.first("write").alias("write"),
            F.expr(f"first(found) FILTER (WHERE {is_write_date}) AS old"),
            F.expr(
                f"first(found.current_price) FILTER (WHERE NOT {is_write_date}) AS prior_price"
            ),
        )
    )
    changes = ", ".join(
        f"if(old.{c} <=> write.{c}, NULL, '{c}')" for c in COMPARED_COLUMNS
    )
    return resolved.withColumn(
        "changed_columns", F.expr(f"if(old IS NULL, '', concat_ws(',', {changes}))")
    ).selectExpr(
        *("stage_seq", "sku", "write.collection_date"),
        "if(old IS NULL, 'inserted', if(changed_columns = '', 'unchanged', 'updated')) AS action",
        *("changed_columns", "write.current_price", "old.current_price AS old_price"),
        *("write.prior_date", "prior_price"),
    )


def _with_asof_fact(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Add the last ``fact`` before each lookup, seeding each bucket with the preceding state."""
    bucket_keys = [*SKU_DATE_KEY, "stretch"]
    events = events.withColumn("stretch", F.shiftright("stage_seq", STRETCH_BITS))
    across_buckets = Window.partitionBy(*SKU_DATE_KEY).orderBy("stretch")
    within_bucket = Window.partitionBy(*bucket_keys).orderBy(
        "stage_seq", F.isnull("write")
    )
    initial_fact, asof_fact = (
        F.last("fact", True).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for window in (across_buckets, within_bucket)
    )
    initial_states = (
        _union_by_name(events, existing.join(events, SKU_DATE_KEY, "left_semi"))
        .groupBy(*bucket_keys)
        .agg(F.expr("max_by(fact, struct(fact IS NOT NULL, stage_seq)) AS fact"))
        .withColumn("fact", initial_fact)
    )
    return _union_by_name(events, initial_states).withColumn("found", asof_fact)


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _with_prior_date(writes: DataFrame, states: DataFrame) -> DataFrame:
    """Add the SKU's latest earlier date that had a fact at the time of each write.

    The list collected per SKU is bounded by the number of calendar days.
    """
    inserted_seq = F.expr(
        "if(count(*) = count(stage_seq), min(stage_seq), NULL) AS born"
    )
    dates_by_sku = (
        states.groupBy(*SKU_DATE_KEY)
        .agg(inserted_seq)
        .groupBy("sku")
        .agg(F.expr("collect_list(struct(collection_date AS day, born)) AS days"))
    )
    is_prior = "d.day < collection_date AND (d.born IS NULL OR d.born < stage_seq)"
    prior_date = F.expr(f"array_max(filter(days, d -> {is_prior}).day)")
    return writes.join(dates_by_sku, "sku").withColumn("prior_date", prior_date)
