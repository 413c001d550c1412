"""Small test corpora. All text is synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import make_df

SCHEMA = "doc_id long, text string, lang string, source string"
COMMON_WORDS = "the of and a to in is it".split()
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two  words \n",
    "It's 12.5%, isn't it?\n\nWE'LL see...\nNext,line.\n \n end  ",
    "café café ́alone ΟΔΟΣ İstanbul ǅ ß ﬁn",
    "no  break  em　 wide\u0085 next  ogham\u001c sep​ zero",
    "漢字 かな。 \U0001f4d8\U0001f469‍\U0001f4bb ٣٤ \0 nul",
    "a <|endoftext|> b<|startoftext|>\n\n <|endoftext|><|ENDOFTEXT|> literal</w> </w>",
    "z" * 3001 + " " + "!" * 777 + " " + "ha" * 500,
]


def generate_text(num_words: int, seed: object) -> str:
    rng, parts = Random(str(seed)), []
    for _ in range(num_words):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(COMMON_WORDS) if rng.random() < 0.4 else rare_word
        parts.append(word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]))
    return "".join(parts)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) tuples. Trailing fields are optional.

    Each of ``extra_columns`` is added as a constant column, to test for column name collisions.
    """
    docs = make_df(spark, SCHEMA, rows).repartition(2)
    return docs.withColumns({name: lit("extra") for name in extra_columns})


def make_edge_case_rows(texts: Iterable[str | None] = ()) -> list[tuple]:
    """Number ``texts`` and the edge cases from 0, then append a duplicate and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[-2], (None, "a row that has no id")]
