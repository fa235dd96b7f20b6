"""Test documents and helpers. All text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "n_tokens",
        "ids",
        "row",
        "kept",
        "score",
        "spans",
        "stratum",
        "n_words",
        "component_id",
    ),
    *("label", "count", "fold", "chunk", "shard", "cutoffs", "words", "a.b c"),
)


def generate_text(seed, n_words):
    """Generate text from synthetic words, different for every seed."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgkmnprstv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_words(text, positions, prefix="x"):
    return " ".join(
        f"{prefix}{i}q" if i in positions else w for i, w in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, generate_text(5, 60)),
    (5, generate_text(5, 60)),
    (6, generate_text(6, 40)),
    (6, generate_text(66, 50)),
    (None, generate_text(7, 45)),
    (None, None),
    (-8, "Ünï 漢字かな 🙂🙂 \x00 a b  c\x1c d\x85 ▁ <s> <|endoftext|> it's  I'LL 12 ٣"),
    (2**62, generate_text(9, 60_000)),
    (2**62, generate_text(9, 60_000)),
    (10, "a" * 70_001),
    (11, " " * 40_000 + "x" + "\n" * 500),
    (12, "🙂a" * 20_000),
]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from (id, text) rows, adding nulls and conflicting columns."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return df.withColumns(
        {
            "lang": F.when(F.col("doc_id") % 3 != 0, "en"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
        | dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def read_stored_rows(data_dir, table_name, *columns):
    """Read the given columns of a Parquet table as a list of row tuples."""
    values = (
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        .to_pydict()
        .values()
    )
    return list(zip(*values))


def to_sorted_tuples(rows):
    """Convert rows or a DataFrame to tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def generate_random_texts(count, fragments, seed=0, longest=40):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(fragments, k=rng.randint(0, longest))) for _ in range(count)
    ]
