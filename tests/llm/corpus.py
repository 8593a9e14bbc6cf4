"""Small test corpora and plain Python reference implementations of text operations. All words are synthetic."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

SYLLABLES = {
    "north": ["sk", "jo", "vik", "en", "hå", "gr", "und", "fj"],
    "south": ["la", "mi", "ño", "ta", "que", "ri", "os", "be"],
    "east": ["да", "ни", "ко", "ст", "вы", "жу", "ра", "ем"],
}

# Column names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "Size",
    "id",
    "label",
    "weight",
    "row",
    "count",
    "fingerprint",
    "sketch",
    "length",
    "ids",
    "group",
)


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with two partitions from `rows`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def words(draw: random.Random, count: int, language: str = "south") -> list[str]:
    return [
        "".join(draw.choices(SYLLABLES[language], k=draw.randint(1, 4)))
        for _ in range(count)
    ]


def prose(draw: random.Random, lines: int = 4, language: str = "south") -> str:
    return "\n".join(
        " ".join(words(draw, draw.randint(6, 18), language)).capitalize() + "."
        for _ in range(lines)
    )


def make_edge_case_rows(
    long_text_words: int = 70_000,
) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, non-ASCII and very long texts, plus duplicate rows and ids and a null id."""
    rng = random.Random(0)
    duplicate_text = prose(rng)
    return [
        (-5, None),
        (1, ""),
        (2, " \t\r\n\v\f "),
        (3, "One"),
        (4, "two\N{NO-BREAK SPACE}WORDS É"),
        (5, "12 + 34 ... \N{GRINNING FACE}\x00"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, duplicate_text),
        (8, prose(rng, 2, "east")),
        (8, prose(rng, 2, "north")),
        (None, prose(rng)),
        (2**62, " ".join(words(rng, long_text_words))),
    ]


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = (
        [
            b" ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hash_bits = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    unsigned = int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(column)] for column in zip(*hash_bits)
        ),
        2,
    )
    return to_signed_int64(unsigned)


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_token_ids(tokenizer: Tokenizer, text: str | None, eos_id: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id], "<u4"
    ).tobytes()
