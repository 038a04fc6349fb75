"""Small synthetic test corpora and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from functools import cache

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wearcast.llm.tokens import default_tokenizer_file
from wearcast.sources.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu ma mi mu na ni nu".split(),
    "bb": "sch er ung ver lich ein ö keit zer wol".split(),
    "cc": "да не ли ро су ва ко ме жи пу".split(),
}

# Column names that the operators use internally, plus some that need special handling in SQL.
CONFLICTING_COLUMNS = (
    "aside_0 aside_6 site page lines kept boilerplate _key _salt document doc copy runs cut best first lane turn tie "
    "piece fingerprint hash words count place draw item_id quality Rank a.b a`b"
).split()


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random words in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE"),
    (
        6,
        "Ünï ÇØDE\N{NO-BREAK SPACE}joined 漢字 🙂 ΟΔΟΣ İ e\N{COMBINING ACUTE ACCENT} \x00 \x1c\x85 it's ~ a~b",
    ),
    (7, "12 345 ... <|endoftext|>"),
    (8, generate_text(8, 60_000)),
    (9, "x" * 20_000),
    (10, generate_text(10, 80)),
    (10, generate_text(10, 80)),
    (11, generate_text(11, 50)),
    (11, generate_text(12, 50)),
    (None, generate_text(13, 50)),
    (None, generate_text(10, 80)),
    (-(1 << 62), "again and " * 60),
    ((1 << 63) - 1, "\n  " + generate_text(14, 40).replace(" ", "\t \r\n") + " \n"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, optionally followed by lang and source."""
    full_rows = [
        (*row, *("aa", "site")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_dataframe(spark, full_rows, DOCUMENT_SCHEMA).coalesce(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names may collide with internal ones. Each column's value is its own name."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_names])
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` added by ``add_conflicting_columns`` are unchanged."""
    table = df.toArrow()
    assert all(
        table[name].unique().to_pylist() == [name] for name in CONFLICTING_COLUMNS
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


@cache
def tokenizer(path: str | None = None) -> Tokenizer:
    """Load the tokenizer at ``path``, or the default tokenizer if no path is given."""
    return Tokenizer.from_file(path or default_tokenizer_file())


def reference_token_ids(text: str | None, path: str | None = None) -> list[int]:
    """Encode the full text directly with the tokenizers library and append the EOS token ID."""
    return [*tokenizer(path).encode(text or "", add_special_tokens=False).ids, 1]


def reference_simhash(text: str | None, shingle_size: int = 4) -> int:
    """Compute the unsigned SimHash fingerprint of a text, one bit at a time."""
    words = split_words(fold(text))
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(len(words) - shingle_size + 1, 1))
        ]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_hamming_distance(
    values: Iterable[int], max_distance: int
) -> dict[int, frozenset[int]]:
    """Map each 64-bit value to its connected component, linking pairs within ``max_distance`` bits by brute force."""
    unvisited, groups = set(values), {}
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = [
                other
                for other in unvisited
                if ((member ^ other) % (1 << 64)).bit_count() <= max_distance
            ]
            unvisited.difference_update(neighbours)
            group.extend(neighbours)
        groups |= dict.fromkeys(group, frozenset(group))
    return groups


def reference_span_dedup(texts: Sequence[str | None], window: int) -> list[list[str]]:
    """Count all n-grams of ``window`` words and return each text's words not covered by a duplicated n-gram."""
    doc_words = [split_words(text) for text in texts]
    doc_ngrams = [list(zip(*(words[i:] for i in range(window)))) for words in doc_words]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    covered = [
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in doc_ngrams
    ]
    return [
        [word for i, word in enumerate(words) if i not in removed]
        for words, removed in zip(doc_words, covered)
    ]
