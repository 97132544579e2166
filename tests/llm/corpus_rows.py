"""Small test corpora and simple reference implementations shared across tests."""

import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key value uses salts size copies turn root node banned kept verdict one_stays content origin place".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Zwei  Wörter\r\n",
    "😀 é\xa0 漢字\u3000 it's\x00 <|endoftext|>",
    "long " * 40_000,
]


def make_document(
    doc_id: int | None,
    text: str | None,
    source: str | None = "a",
    lang: str | None = None,
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def make_edge_case_documents() -> list[dict]:
    """Return documents covering edge-case texts, a duplicate row, a duplicate ID, and null IDs and sources."""
    rows = [make_document(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate = make_document(7, "the very same row", None)
    return [
        *rows,
        duplicate,
        duplicate,
        make_document(7, "another text with that id"),
        make_document(None, "a text without any id"),
    ]


def make_random_text(
    num_words: int, seed: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    return all(
        row[name] == "mine"
        for row in rows
        for name in [*CONFLICTING_COLUMNS, "odd.name"]
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components |= dict.fromkeys(components[right], components[left])
    return {node: min(component) for node, component in components.items()}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_path()))


def token_ids(text: str | None) -> list[int]:
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]
