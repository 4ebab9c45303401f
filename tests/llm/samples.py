"""Small test corpora. All words and texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import create_literal_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tas vu né ör shi pel dor an".split()
_FUNCTION_WORDS = "the of and to in a is it".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two words",
    "ÉCOLE école École",
    "nul\0byte 🙂",
    "y" * 5000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "bitmap block component_id count doc.id epoch fingerprint fold keep key line position row "
    "score size taken toxic weight y _range _word"
).split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministic for a given seed."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else word
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Create a multi-partition ``(doc_id, text)`` DataFrame with rows in shuffled order."""
    rows = list(texts.items() if isinstance(texts, Mapping) else enumerate(texts))
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(3)


def with_edge_cases(docs: DataFrame) -> DataFrame:
    """Add duplicate rows, copies with null text or null IDs, and conflicting column names."""
    subset = docs.filter(F.col("doc_id") % 2 == 0)
    null_text_df = subset.withColumn("text", F.lit(None).cast("string"))
    null_id_df = subset.withColumn("doc_id", F.lit(None).cast("long"))
    combined = docs.union(subset).union(null_text_df).union(null_id_df).coalesce(3)
    return combined.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def reference_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: node for node in ids}
    for edge in edges:
        low, high = sorted(components[node] for node in edge)
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components
