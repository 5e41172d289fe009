"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id n size row key node count shard slot place queue weight draws document score toxicity personal_data notices "
    "licenses n_tokens sections component item_id lot a b _cell _key _part _carried _range"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows, schema="doc_id long, text string"):
    """Build a DataFrame from the rows, adding any missing CONFLICTING_COLUMNS to expose name collisions."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def generate_words(rng: random.Random, count: int) -> list[str]:
    syllables = [
        "ba",
        "ke",
        "lo",
        "mu",
        "ni",
        "pra",
        "so",
        "té",
        "vu",
        "wy",
        "zan",
        "for",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
