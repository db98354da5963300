"""Test helpers and small corpora. All text is synthetic."""

import itertools
import os
import random
from collections import Counter
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.session import create_small_dataframe

SYLLABLES = "ka lo mi ren tus vel or an Zé ñu ß 字".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "data key row start stop ids part size shard position fingerprint score spans count "
    "document_key sieve_word sieve_bits old new cell root toxic host path verdict n_links"
).split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, "One"),
    (904, "two WORDS \x00 İK😀"),
    (905, generate_text(905, 150)),
    (905, generate_text(905, 150)),
    (906, generate_text(906, 30)),
    (906, generate_text(907, 30)),
    (None, generate_text(908, 30)),
    (None, None),
    (-(2**63), generate_text(909, 90_000)),
    (2**63 - 1, "x" * 5000),
]


def create_partitioned_df(
    spark: SparkSession, records: list[tuple], schema: str
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    df = create_small_dataframe(
        spark, [dict(zip(column_names, record)) for record in records], schema
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in column_names
    }
    return df.repartition(3).withColumns(extra_columns)


def documents(spark: SparkSession, records: list[tuple]) -> DataFrame:
    return create_partitioned_df(spark, records, "doc_id BIGINT, text STRING")


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns and count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns).collect()))


@cache
def plain_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def brute_force_components(values: list, has_edge) -> list[set[int]]:
    """Return each value's connected component as a set of indexes, comparing all pairs."""
    components = [{index} for index in range(len(values))]
    for a, b in itertools.combinations(range(len(values)), 2):
        if components[a] is not components[b] and has_edge(values[a], values[b]):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components
