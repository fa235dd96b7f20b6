"""Naive Bayes classifier that predicts a product's category from the words in its title.

The model is a table with one weight per observed (word, category) pair, so neither the vocabulary
nor the model has to fit on one machine. Each category's word frequencies are interpolated with the
corpus frequencies (Jelinek-Mercer smoothing), which gives unseen pairs a weight of 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.operators.rows import get_latest_by_key
from shelfmart.operators.star import with_category_name
from shelfmart.schemas import UNKNOWN_CATEGORY
from shelfmart.sources.scratch import materialize

# Interpolation weight: the fraction of a title's words assumed to be specific to its category.
CATEGORY_WORD_SHARE = 0.2
# SKUs with these suffixes are held out as the test set for measuring accuracy.
TEST_SKU_SUFFIXES = ["0", "1", "2"]

# Zero-weight token appended to every title so the most frequent category is always a candidate.
_PRIOR_TOKEN = ""


def category_from_title(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each SKU's latest title and category with its ``role`` and ``predicted_category``.

    The role is ``unknown`` for products in the Unknown category, otherwise ``test`` or ``train``.
    """
    versions = products.select("sku", "valid_from", "title", "category_key")
    latest = with_category_name(
        get_latest_by_key(versions, ["sku"], "valid_from"), categories
    )
    role = (
        F.when(F.col("category_name") == UNKNOWN_CATEGORY, "unknown")
        .when(F.substring("sku", -1, 1).isin(TEST_SKU_SUFFIXES), "test")
        .otherwise("train")
    )
    titles = materialize(
        latest.select("sku", "title", "category_name", role.alias("role"))
    )
    model = materialize(train(titles.where("role = 'train'")))
    return titles.join(predict(model, titles), "sku", "left")


def train(examples: DataFrame) -> DataFrame:
    """Fit a ``weight`` per ``word`` and ``category_name``, along with each category's ``prior``."""
    tokenized = examples.select("category_name", _tokenize_title().alias("words"))
    category_stats = tokenized.groupBy("category_name").agg(
        _to_fixed_point(F.log(F.count("*"))).alias("prior"),
        F.sum(F.size("words")).alias("category_words"),
    )
    word_counts = (
        tokenized.select("category_name", F.explode("words").alias("word"))
        .groupBy("word", "category_name")
        .agg(F.count("*").alias("uses"))
    )
    corpus_counts = word_counts.groupBy("word").agg(F.sum("uses").alias("all_uses"))
    total_words = category_stats.select(F.sum("category_words")).scalar()
    lift = F.expr("uses / category_words / all_uses") * total_words
    weight = _to_fixed_point(
        F.log1p(lift * CATEGORY_WORD_SHARE / (1 - CATEGORY_WORD_SHARE))
    )
    weights = (
        word_counts.join(corpus_counts, "word")
        .join(category_stats, "category_name")
        .select("word", "category_name", "prior", weight.alias("weight"))
    )
    majority_class = category_stats.orderBy(F.desc("prior"), "category_name").limit(1)
    return weights.union(
        majority_class.select(F.lit(_PRIOR_TOKEN), "category_name", "prior", F.lit(0))
    )


def predict(model: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` for each ``sku``, based only on its ``title``."""
    return (
        titles.select(
            "sku",
            F.explode(F.array_append(_tokenize_title(), _PRIOR_TOKEN)).alias("word"),
        )
        .join(model, "word")
        .groupBy("sku", "category_name")
        .agg(F.expr("max(prior) + sum(weight) AS score"))
        .groupBy("sku")
        .agg(
            F.expr(
                "min_by(category_name, struct(-score, category_name)) AS predicted_category"
            )
        )
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return a single row with the test set size and the fraction predicted correctly."""
    return predictions.where("role = 'test'").selectExpr(
        "count(*) AS tested",
        "avg(CAST(predicted_category <=> category_name AS int)) AS accuracy",
    )


def _tokenize_title() -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower("title"), F.lit(r"(?U)\w+"), 0)
    )


def _to_fixed_point(score: Column) -> Column:
    """Scale to an integer so sums are order-independent and equal titles get equal predictions."""
    return F.floor(score * 1e9)
