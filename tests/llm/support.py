"""Helpers that build small document DataFrames for the text operator tests. All text is synthetic."""

import random
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

Document = tuple[int | None, str | None]

SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "nur",
    "pe",
    "quo",
    "ré",
    "sta",
    "ti",
    "vo",
    "wen",
    "zu",
    "ßa",
    "bri",
    "dan",
)
STOP_WORDS = ("the", "of", "and", "to", "in", "a", "is")

# Intermediate and output column names used by the operators. Added to every test DataFrame to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "row",
        "digest",
        "node",
        "component",
        "bucket",
        "cell",
        "address",
        "size",
        "rank",
        "variant",
        "spans",
    ),
    *(
        "lines",
        "number",
        "removed",
        "kept",
        "keep",
        "keep_id",
        "text_sha256",
        "pattern",
        "item_id",
        "n_tokens",
    ),
    *("host", "path", "rule", "verdict", "_key_digest", "_block", "a.b"),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(num_words, rng.randint(6, 16))
        words = (
            (
                rng.choice(STOP_WORDS)
                if rng.random() < 0.3
                else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(sentence_length)
        )
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= sentence_length
    return " ".join(sentences)


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each of the given positions with a new word."""
    return " ".join(
        f"new{pos}" if pos in positions else word
        for pos, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[Document]:
    """Return rows with null and empty values, a very long text, duplicates, one ID with two texts, and extreme IDs."""
    return [
        (900, None),
        (901, ""),
        (None, None),
        (None, generate_text(900, 40)),
        (None, generate_text(901, 40)),
        (902, generate_text(901, 40)),
        *[(903, generate_text(903, 40))] * 3,
        (904, generate_text(904, 40)),
        (904, generate_text(905, 40)),
        (905, " \n\t"),
        (906, "?!"),
        (907, generate_text(907, 12_000)),
        (-(2**63), generate_text(908, 40)),
        (2**62, generate_text(908, 40)),
    ]


def make_df_with_conflicting_columns(
    spark: SparkSession, schema: str, rows: Sequence[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` and append all ``CONFLICTING_COLUMNS``, half of them null."""
    extra_values = [
        name if i % 2 else None for i, name in enumerate(CONFLICTING_COLUMNS)
    ]
    full_schema = ", ".join(
        [schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return make_df(spark, full_schema, [(*row, *extra_values) for row in rows])


def make_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    """Create a documents DataFrame that includes the conflicting columns."""
    return make_df_with_conflicting_columns(spark, "doc_id bigint, text string", rows)


def id_sort_key(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders null IDs last."""
    return doc_id is None, doc_id or 0


def brute_force_components[Item](
    items: Sequence[Item], has_edge: Callable[[Item, Item], bool]
) -> dict[Item, Item]:
    """Map each item to a representative of its connected component by comparing all pairs."""
    components = {item: item for item in items}
    for left, right in combinations(list(components), 2):
        if components[left] != components[right] and has_edge(left, right):
            components = {
                item: components[left] if root == components[right] else root
                for item, root in components.items()
            }
    return components
