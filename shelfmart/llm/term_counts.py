"""Exact per-source counts of each language's frequent terms, from sparse document vectors."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    Ragged,
    to_utf8_bytes,
    find_flagged_runs,
    lengths_to_offsets,
    concat_ranges,
    struct_array,
)
from shelfmart.llm.frames import (
    batch_udf,
    clean_text,
    expand_struct,
    limit_arrow_batch_size,
)
from shelfmart.llm.sparse_sums import sum_vectors
from shelfmart.sources.scratch import create_scratch_folder

GROUP = ["lang", "source"]
MAX_INT = 2**31 - 1

# Vectorizer vocabularies are collected and broadcast, so their number and total size are checked
# first. Languages over either limit fall back to a shuffle that produces the same counts.
MAX_VECTORIZERS = 64
MAX_VECTORIZED_TERMS = 4_000_000
# Vocabulary sizes are estimated by sampling one in this many distinct terms.
PROBE_STRIDE = 64

_SPACE = ord(" ")
_OTHERS = -1


def select_group_texts(docs: DataFrame) -> DataFrame:
    """Select ``lang``, ``source`` and ``text``, replacing nulls with empty strings."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.select(
        *(clean_text(column).alias(column) for column in (*GROUP, "text"))
    )


def count_frequent_terms(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Count, per source, the terms that occur in at least ``min_docs`` texts of a language.

    Returns ``lang``, ``source``, ``term`` and ``count``, omitting zero counts. A term is a run of
    ASCII letters (lowercased) and non-ASCII characters. The texts are partitioned by language once,
    so each vectorizer fit reads only its own partition.
    """
    if min_docs < 1:
        raise ValueError("min_docs is a number of documents, at least 1")
    texts = select_group_texts(docs)
    # CountVectorizer stores document counts as 32-bit integers.
    doc_counts = (
        texts.groupBy("lang").count().where(F.col("count").between(min_docs, MAX_INT))
    )
    languages = [
        row.lang
        for row in doc_counts.orderBy(F.desc("count"), "lang").take(MAX_VECTORIZERS)
    ]
    terms = _terms_by_language(texts, languages)

    selected = _select_partitions_within_limit(
        terms.where(F.col("shelf") != _OTHERS), len(languages), min_docs
    )
    counts = [
        _vector_sums(terms.where(F.col("shelf") == partition), min_docs)
        for partition in selected
    ]
    counts.append(
        _count_terms_with_shuffle(terms.where(~F.col("shelf").isin(selected)), min_docs)
    )
    return reduce(DataFrame.unionByName, counts)


def _terms_by_language(texts: DataFrame, languages: list[str]) -> DataFrame:
    """Materialize each text's ``terms``, with one ``shelf`` partition per listed language."""
    spark = texts.sparkSession
    language_array = F.array(*map(F.lit, languages)).cast("array<string>")
    tokenized = texts.select(
        *GROUP,
        expand_struct(
            batch_udf(_extract_terms, "terms string, probed array<string>")("text")
        ),
        (F.array_position(language_array, F.col("lang")) - 1).alias("shelf"),
    )
    path = create_scratch_folder(spark, "terms")
    tokenized.write.mode("append").partitionBy("shelf").parquet(path)
    stored = spark.read.schema(tokenized.schema).parquet(path)
    return stored.withColumn(
        "terms", F.expr("if(terms = '', array(), split(terms, ' '))")
    )


def _extract_terms(texts: pa.Array) -> pa.StructArray:
    """Return each text's space-separated ``terms`` and a list of sampled terms, ``probed``."""
    lowered = bytes(range(256)).lower()
    byte_map = bytes(
        byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in lowered
    )
    values, offsets = to_utf8_bytes(texts)
    data = Ragged(
        np.frombuffer(values.tobytes().translate(byte_map), np.uint8), offsets
    )
    keep = data.values != _SPACE
    sampled = _sample_terms(data, *find_flagged_runs(data, keep))
    keep[1:] |= keep[:-1].copy()
    terms = pc.ascii_trim(data.where(keep).to_bytes_array(pa.string()), " ")
    return struct_array(terms=terms, probed=sampled)


def _sample_terms(data: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Sample about one in ``PROBE_STRIDE`` distinct terms by a cheap hash, with all occurrences."""
    weights = np.random.default_rng(0).integers(256, size=256, dtype=np.uint8)
    weights[_SPACE] = 0
    hashes = np.add.reduceat(weights.take(data.values), starts, dtype=np.uint8)
    is_sampled = hashes % PROBE_STRIDE == 0
    starts, lengths = starts[is_sampled], (ends - starts)[is_sampled]
    terms = Ragged(
        data.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    per_text = Ragged(
        terms.to_bytes_array(pa.string()), np.searchsorted(starts, data.offsets)
    )
    return per_text.to_list_array()


def _select_partitions_within_limit(
    terms: DataFrame, n_partitions: int, min_docs: int
) -> list[int]:
    """Select partitions, largest first, whose estimated total vocabulary fits within the limit."""
    sampled = terms.select("shelf", F.explode(F.array_distinct("probed")).alias("term"))
    frequent_terms = (
        sampled.groupBy("shelf", "term").count().where(F.col("count") >= min_docs)
    )
    vocab_sizes = dict(
        frequent_terms.groupBy("shelf").agg(F.count("*") * PROBE_STRIDE).collect()
    )
    selected = []
    remaining_capacity = MAX_VECTORIZED_TERMS
    for partition in range(n_partitions):
        if vocab_sizes.get(partition, 0) <= remaining_capacity:
            selected.append(partition)
            remaining_capacity -= vocab_sizes.get(partition, 0)
    return selected


def _vector_sums(terms: DataFrame, min_docs: int) -> DataFrame:
    """Vectorize the documents of one language and sum the vectors per source."""
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="vector", minDF=min_docs, vocabSize=MAX_INT
    )
    model = vectorizer.fit(terms)
    vectors = model.transform(terms).select(
        *GROUP, expand_struct(F.unwrap_udt("vector"))
    )
    counts = sum_vectors(vectors, GROUP).join(
        _load_vocabulary(terms.sparkSession, model), "index"
    )
    return counts.select(*GROUP, "term", "count")


def _load_vocabulary(spark: SparkSession, model: CountVectorizerModel) -> DataFrame:
    """Save the model and read ``index`` and ``term`` on executors, hinting a sort-merge join."""
    path = f"{create_scratch_folder(spark, 'vectorizer')}/model"
    model.save(path)
    model_data = spark.read.parquet(f"{path}/data")
    return model_data.select(F.posexplode("vocabulary").alias("index", "term")).hint(
        "merge"
    )


def _count_terms_with_shuffle(terms: DataFrame, min_docs: int) -> DataFrame:
    """Count frequent terms with a shuffle, without collecting a vocabulary."""
    frequent_terms = (
        terms.select("lang", F.explode(F.array_distinct("terms")).alias("term"))
        .groupBy("lang", "term")
        .count()
        .where(F.col("count") >= min_docs)
    )
    counts = (
        terms.select(*GROUP, F.explode("terms").alias("term"))
        .groupBy(*GROUP, "term")
        .count()
    )
    return counts.join(frequent_terms, ["lang", "term"], "left_semi")
