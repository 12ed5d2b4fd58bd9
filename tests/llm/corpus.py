"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "one two",
    "ÄÖ äö İ ß 😀 no\u00a0break wide\u2003space \x00 \x1c",
    "a a a a a a a a",
    "line\nline\n\nline\r\nline \n#*$%&|<>",
    "x" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "a b block cell cluster component_id count draw fingerprint held_out host id ids kept n_tokens payload score "
    "shard space token total vector words _key"
).split()


def words(text: str | None, fold_case: bool = True) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.translate(ASCII_LOWER) if fold_case else text
    )


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefgh"
) -> str:
    """Generate random words of one to four letters, so that short words repeat often."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.getrandbits(40)}"
    return " ".join(tokens)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame with the ``documents`` table schema, filling omitted columns after ``text`` with nulls."""
    return create_df(
        spark, [(*row, *[None] * (5 - len(row))) for row in rows], DOCUMENTS_SCHEMA
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns that operators must not confuse with their internal columns of the same name."""
    return df.withColumns(
        {name: lit("clutter") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def compute_component_ids(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
