"""A small corpus of edge cases. All addresses, numbers and keys are synthetic test data."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histomill.llm.invented_text import generate_prose
from tests.support import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

PROSE = generate_prose(Random(1), 400)

TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS\n",
    "12345 +-*/ 678",
    "a b c a b c\n\n a b c\n\n a b c\n#$% <b>&|",
    "no break wide \u0085 next\x1cfile\x00nul   x",
    "Émile's café – naïve é ΟΔΟΣ İ ß 東京タワー 👩‍👩‍👧 don't  I'LL   go \n\n",
    "before  <|endoftext|> <|startoftext|>after<|endoftext|>",
    "Write to jo.e+1@mail.example.org from 10.0.0.255 or call +1 (202) 555-0143.",
    PROSE,
    PROSE,
    PROSE.upper(),
    PROSE + " and one more",
    "again and again " * 300,
    "x" * 30_000 + "é" * 500,
    generate_prose(Random(2), 260_000),
]

ROWS = [
    (3 * i - 7, text, ["en", "xx", None][i % 3], ["b", "é", None, "", "B"][i % 5], 1)
    for i, text in enumerate(TEXTS)
]

# Names that collide with the operators' output or intermediate columns, or need special handling.
CONFLICTING_COLUMNS = [
    *"row key score kept size count ids spans ratio n_words lang_pred decoded fingerprint".split(),
    *[
        "copies",
        "component",
        "votes",
        "place",
        "path",
        "value",
        "_salt",
        "a.b",
        "two `words`",
    ],
]


def documents(spark: SparkSession, rows: list[tuple] = ROWS) -> DataFrame:
    return table(spark, SCHEMA, rows)


def docs_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in CONFLICTING_COLUMNS),
    )
