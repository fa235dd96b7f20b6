"""Star schema joins from facts to their dimensions.

These joins have no broadcast hints. Spark broadcasts a dimension if its measured size is small
enough, and otherwise uses a shuffle join and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.schemas import MEASURES, SKU_DATE_KEY


def with_category_name(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name``, dropping rows with an orphaned category key."""
    return facts.join(categories, "category_key")


def filter_known_categories(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Keep the rows whose category key exists in the category dimension."""
    return facts.join(categories, "category_key", "left_semi")


def star_join(
    facts: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``category_name`` and the ``title`` and ``rating`` of each fact's product version.

    Facts with an orphaned foreign key are dropped.
    """
    versions = products.select("product_key", "title", "rating")
    return with_category_name(facts.join(versions, "product_key"), categories)


def described_facts(
    facts: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    version_columns: Sequence[str] = ("valid_from", "valid_to", "rating"),
) -> DataFrame:
    """Replace each fact's foreign keys with dimension attributes, null for orphaned keys."""
    return (
        facts.join(
            products.select("product_key", "title", *version_columns),
            "product_key",
            "left",
        )
        .join(categories, "category_key", "left")
        .select(*SKU_DATE_KEY, "title", "category_name", *version_columns, *MEASURES)
    )


def flag_missing_keys(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    dimension_key: str,
    flag_column: str,
) -> DataFrame:
    """Flag rows whose foreign key is null or unmatched. The dimension key must be unique."""
    known_keys = dimension.select(F.col(dimension_key).alias("known_key"))
    return (
        df.join(known_keys, F.col(foreign_key) == F.col("known_key"), "left")
        .withColumn(flag_column, F.isnull("known_key"))
        .drop("known_key")
    )
