"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotach.llm.tables import DOCUMENTS
from tests.builders import Rows, make_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row identity fingerprint component_id words hashes item item_id start span width block mask "
    "counts features score quality draw lane range count rank slot epoch position point size own "
    "bucket host cohort payload content original offset length kept spans n_words"
).split()

_SYLLABLES = (
    "an ber chi do en fal gor hi in jo ka lem mo nu or pa que ri sta tu ver wo".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with twelve words per line, deterministic for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[n : n + 12]).capitalize() + "." for n in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (900, None, None, None),
    (901, "", "en", "web"),
    (902, " \t\n\x0b", "en", None),
    (903, "Éin 😀\x00 WORT", None, "web"),
    (None, generate_text(904, 40), "en", "web"),
    (905, generate_text(905, 60), "en", "web"),
    (905, generate_text(905, 60), "en", "web"),
    (905, generate_text(906, 60), "en", "web"),
    (-7, generate_text(907, 30_000), "en", "books"),
    (2**62, "x" * 150_000, "en", "books"),
]


def make_documents_df(spark: SparkSession, rows: Rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text, lang, source) rows, adding conflicting columns."""
    return add_conflicting_columns(make_dataframe(spark, DOCUMENTS.schema, rows))


def add_conflicting_columns(
    df: DataFrame, names: Iterable[str] = CONFLICTING_COLUMNS
) -> DataFrame:
    return df.withColumns(dict.fromkeys(names, F.lit("theirs")))


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))
