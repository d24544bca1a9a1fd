"""Small test corpora. All texts are synthetic, including the deliberately malformed ones."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "address bucket coded component_id count counts cut document group ids kept kept_text length "
    "n_removed n_words place row score set_id size spans tokens toxic variant verdict"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  words ",
    "a b c d e\x00f \x1c g\x85h",
    "İstanbul STRASSE Straße ΟΔΟΣ é ́e ﬁn 👩‍👩‍👧 𐍈 漢字かな",
    "▁marks ▁▁ <s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b it's",
    "line\nline\n\n \nline\r\nline #*$%&|<>",
    "echo " * 40 + "<|ENDOFTEXT|> Stop!'s e.g.,x",
    "x" * 300 + " " * 100 + "the" * 50,
]


def generate_texts(seed: int, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate synthetic words with a Zipf-like frequency distribution."""
    syllables = "an er in on re st th ti ou ly".split()
    rng = random.Random(seed)
    ranks = (int(vocab_size ** rng.random()) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in str(rank)) for rank in ranks]


def make_edge_case_rows() -> Rows:
    """Return edge-case and very long texts, extreme, null and reused IDs, and a duplicate row."""
    shared_text = " ".join(generate_texts(1, 30))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (-(2**63), " ".join(generate_texts(2, 60_000))),
        (2**63 - 1, shared_text),
        (None, shared_text),
        (50, shared_text),
        (50, shared_text),
        (51, f"{shared_text} and more"),
        (51, " ".join(generate_texts(3, 40))),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame in up to three partitions, plus conflicting columns."""
    documents = spark.createDataFrame(
        list(rows), "doc_id bigint, text string"
    ).coalesce(3)
    return documents.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit(None).cast("string"))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
