"""Small test corpora and shared helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hearthstat.llm.corpus import EOS_TOKEN_ID, WORD_TOKENIZER_FILE
from hearthstat.llm.tokenizing import resolve_tokenizer_path

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "a",
    "It's 12,345.60 -- isn't it?  We'll see...\n\nNext   line\r\nend. ",
    "Ärger, é and e\u0301, İstanbul, ΟΔΟΣ, ß ſ \u00a0x \u2003y\u3000 z \x85 \x1c w",
    "emoji 😀😀 and 中文，没有空格。 \ufeff \x00 end",
    "before <|endoftext|> and<|startoftext|>after <|ENDOFTEXT|>",
    "a" * 3000,
)

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "id item fingerprint salt salts shard draw size ids start length host template page row rank "
    "vector version found secrets own height ancestor kept n_tokens content"
).split()


def generate_text(
    n_words: int, seed: int, syllables: str = "ba do ki lu me no ra si tu ve"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@cache
def library_tokenizer(name: str = WORD_TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(
    text: str | None, name: str = WORD_TOKENIZER_FILE
) -> list[int]:
    """Return a document's token IDs from the ``tokenizers`` library, followed by the EOS token."""
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def compute_connected_components(
    ids: Sequence[int], adjacency: np.ndarray
) -> dict[int, tuple[int, int]]:
    """Map each ID to its degree and the minimum ID in its component, given an adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    min_ids = np.array(ids)
    for _ in ids:
        min_ids = (
            np.where(adjacency, min_ids, min_ids[:, None]).min(axis=1).clip(max=min_ids)
        )
    return dict(zip(ids, zip(adjacency.sum(axis=1).tolist(), min_ids.tolist())))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
