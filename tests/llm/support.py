"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.odd_rows import HIGHEST_ID, LOWEST_ID

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  padded   three words \n",
    "It's 12.5% OFF, they'll say!\n\n  Isn't it?  ",
    "ÉCOLE École école e\u0301cole straße İstanbul",
    "no\xa0break\u2003space\u2028line \x85 next \x1c \x00 nul\u3000 wide\xa0 \n end",
    "東京 は 大きい 🍋🍋 👩‍👩‍👧 \U0010ffff \ufffd \ua7cea\u0c5c1",
    "before<|endoftext|>after <|endoftext|> <|endoftext \n<|endoftext|>",
    "a b c a b c a b d\nsame line\nsame line\n \n \nsame line\r\n#*$%&|<>",
    "▁sign ▁ ▁▁x",
    "x" * 5000,
    "ab" * 700 + " " * 600 + "é" * 300,
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "anchor",
    "bucket",
    "cell",
    "component",
    "count",
    "end",
    "fingerprint",
    "held_out",
    "identity",
    "is_open",
    "is_trusted",
    "kept",
    "label",
    "lowest",
    "n_tokens",
    "n_words",
    "part",
    "repeats",
    "row",
    "score",
    "start",
    "statistics",
    "stays",
    "token_ids",
    "vector",
    "word",
    "words",
)

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*"ab AB1.,'|<\n\t\r\xa0\u2003é×東🍋▁", "'s", "  ", " the", "<|endoftext|>"]
    )
    | strategies.characters(codec="utf-8"),
    max_size=40,
).map("".join)

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tus",
    "va",
    "por",
    "en",
    "dil",
    "sho",
    "que",
    "an",
)


def prose(seed: int, words: int, syllables: tuple[str, ...] = _SYLLABLES) -> str:
    """Generate sentences of synthetic words, in which short words repeat most often."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + sep for sep in separators
    ).strip()


def junk(seed: int, words: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or a single repeated word."""
    clean_words = prose(seed, words).split()
    return [
        "!! ".join(clean_words).upper(),
        "$$$ ".join(clean_words),
        " ".join(clean_words[:1] * words),
    ][seed % 3]


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering the edge-case texts, a very long text, boundary and null ids, and a duplicate row."""
    duplicate_row = (500, prose(1, 70))
    extra_rows = [
        (LOWEST_ID, prose(2, 30_000)),
        (HIGHEST_ID, prose(3, 60)),
        (None, prose(4, 55)),
        duplicate_row,
        duplicate_row,
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 3,
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return make_df(spark, rows, schema, partitions)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema, partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from ``rows``, with all ``CLASHING_COLUMNS`` added."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    extra_cols = (F.lit("extra").alias(name) for name in CLASHING_COLUMNS)
    return spark.createDataFrame(table).repartition(partitions).select("*", *extra_cols)


def split_words(text: str | None, lowered: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lowered else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
