"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanlab.execution import create_local_df
from tests.support import assert_same_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"
# The operators' output and intermediate column names, plus a dotted and a mixed-case name.
CONFLICTING_COLUMNS = """band before block component_id copies count digest good group key leak lines n n_rows
    number original payload piece quality rank recipe rejected score shard size slot target training
    _slice _slices a.b Count2""".split()

_SYLLABLES = {
    "en": "th ing er sh ou ly ed wh ea ght",
    "de": "sch ung keit ein ü ach tz pf ver ß",
    "fr": "eau é oi ment que è aux ç ier ê",
}
_STOP_WORDS = {
    "en": "the of and to in",
    "de": "der die und das mit",
    "fr": "le les et du une",
}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    syllables = _SYLLABLES[lang].split()
    stop_words = _STOP_WORDS[lang].split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(stop_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return " ".join(generate_word() for _ in range(n_words)).capitalize() + "."


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in each column, blank, short and long texts, and a duplicate."""
    duplicate_row = (9005, "One row, sent twice over: just the same.", "en", "web")
    return [
        (9000, None, "en", "web"),
        (9001, "", None, None),
        (9002, " \t\n\x0b\x0c\r", "de", ""),
        (9003, "12 ... 34 \N{GRINNING FACE}", "fr", "web"),
        (9004, "É\xa0é nul\0 x\x1fy", None, "web"),
        duplicate_row,
        duplicate_row,
        (None, "A row that has lost its id.", "en", None),
        (-(2**63), "x" * 300_000, None, "web"),
        (2**63 - 1, generate_text(random.Random(0), 200_000), "en", "books"),
    ]


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, plus conflicting columns."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return with_conflicting_columns(
        create_local_df(spark, padded_rows, DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str | Path, table: str
) -> None:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
