"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hectagrid.execution import create_local_df
from hectagrid.llm.frames import WORD_PATTERN

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = "ba de ki lo mu na pe ri so tu va ze ché mün or an".split()

# Internal column names used by the operators, plus two names that need quoting.
INTERNAL_COLUMN_NAMES = (
    """row _row _key _found _fields identity document place node label count key origin
    group line lines template numbers first found value rule event weight limits col
    dropped_lines a.b `""".split()
)


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(seed: int, words: int = 80, per_line: int = 20) -> str:
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    lines = (
        " ".join(tokens[start : start + per_line])
        for start in range(0, words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    return create_local_df(
        spark, [(*row, row[1] and len(row[1]) or None) for row in padded_rows], SCHEMA
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, enumerate(texts))


# Exceeds the block size, so it cannot end up in a single block with all the other rows.
LONG_TEXT = generate_text(-1, words=170_000, per_line=400)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\n\x0b\x0c\r ", "en", None),
    (4, "one", None, "web"),
    (5, LONG_TEXT, "en", "books"),
    (6, generate_text(6), "en", "web"),
    (6, generate_text(6), "en", "web"),
    (7, generate_text(7), "de", "web"),
    (7, generate_text(70), "de", "Web"),
    (None, generate_text(8), "en", ""),
    (-(2**63), "ΟΔΟΣ İß é \U0001f600 \x00\x1f  漢字\r\n" + "x" * 3_000, "el", "web"),
    (2**63 - 1, generate_text(6), "en", "\U0001f600"),
]


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    """Return ``EDGE_CASE_ROWS`` with ``INTERNAL_COLUMN_NAMES`` and the given columns added."""
    extra_columns = {
        name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *conflicting_columns)
    }
    return make_documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


def collect_checking_passthrough(df: DataFrame) -> list:
    """Collect rows, asserting that passthrough columns are unchanged and column names are unique."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)
    return rows


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
