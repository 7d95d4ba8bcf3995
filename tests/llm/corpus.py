"""Small test corpora. All texts are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi nu pe ra si tu vo we".split()


def random_text(seed: int, n_words: int, syllables: int = 4) -> str:
    """Generate random words. Fewer syllables give a smaller vocabulary."""
    rng = random.Random(seed)
    words = (
        rng.choices(_SYLLABLES, k=rng.randint(1, syllables)) for _ in range(n_words)
    )
    return " ".join(map("".join, words))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "It's 12 o'clock;  they'RE\n\nlate.\n",
    "İstanbul ΟΔΟΣ Straße e\u0301 é\u00a0x\u2028y\x1cz\x85 \u3000 日本語 😀😀",
    "nul\x00byte nul\x00 nul",
    "a " * 300,
    "a" * 3001,
    "same line\nsame line\n\n \nsame line\r\nother",
    "x <|endoftext|>  <|startoftext|>y<|ENDOFTEXT|>",
    random_text(1, 80),
    random_text(1, 80),
    random_text(2, 60_000, syllables=2),
]


def documents(spark, texts, ids=None, sources=None, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame in which every third language and default source is null."""
    ids = range(len(texts)) if ids is None else ids
    sources = sources or [(None, "a", "b")[i % 3] for i in range(len(texts))]
    languages = [("en", None, "de")[i % 3] for i in range(len(texts))]
    lengths = [None if text is None else len(text) for text in texts]
    table = pa.table(
        [list(ids), list(texts), languages, sources, lengths], schema=DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with an operator's output and temporary columns, plus a dotted name."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "row", "count", "a.b")}
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())
