"""Synthetic texts and reference implementations shared across tests."""

import re
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

_LOWER_CASE = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

# Names that collide with the operators' output or internal columns, plus one that needs quoting.
CLASHING_COLUMNS = "id key size score row count root piece _word _bits _plan _planned _scan _place _text _leaving a.`b".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def prose(rng: Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(
    rng: Random, text: str, n_edits: int, vocabulary: int = 3
) -> str:
    """Replace random words in the text. The default vocabulary is small so that copies often share an edit."""
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(vocabulary)}"
    return " ".join(words)


def edge_case_documents() -> list[tuple[int | None, str | None, str | None]]:
    """Return rows covering nulls in each column, blank and very long texts, a duplicate row and a duplicate id."""
    return [
        (9001, None, "web"),
        (9002, "", None),
        (9003, " \t\n\x0b\x0c\r", "web"),
        (9004, "Only\xa0three SHORT words", "news"),
        (9004, "Only\xa0three SHORT words", "news"),
        (9005, "only\xa0three short\twords ", None),
        (9006, "one id with a first text", "web"),
        (9006, "the same id with quite another", "web"),
        (None, "a row that has no id at all", "web"),
        (9007, prose(Random(0), 450_000), "books"),
        (9008, "É" * 70_000, "books"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
