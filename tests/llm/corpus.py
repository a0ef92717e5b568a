"""Builders for small test corpora. All texts are synthetic."""

import itertools
import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from barloom.reporting import create_small_df

_SYLLABLES = (
    "an ber co dul en fi gar ho is jen ka lo mi nor ot pe ra sun ti ul ve wo".split()
)
_VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 3) for rank in range(len(_VOCABULARY)))
)

# Null, empty and blank texts, unusual whitespace, multibyte characters, and non-ASCII case mappings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "a\u00a0b\u2003c\x1cd\x85e",
    "😀 É é İ\x00 ß",
    "A a A a\r\nA a\r\n\n\n",
]


def prose(n_words: int, seed: int) -> str:
    """Generate random text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(
        random.Random(seed).choices(
            _VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of ``texts`` with sequential IDs from 0, spread over a few partitions."""
    return make_docs_df(spark, enumerate(texts))


def make_docs_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    return create_small_df(
        spark, rows, f"doc_id long, text string{extra_columns_ddl}"
    ).repartition(3)


def with_extra_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add literal columns to ``docs``, each containing its own name."""
    return docs.select("*", *(F.lit(name).alias(name) for name in ("odd.name", *names)))


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def read_table_rows(data_dir: str, table: str) -> list[Row]:
    """Read a Parquet table's rows, sorted by the first column."""
    return sorted(
        (
            Row(**row)
            for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        ),
        key=lambda row: row[0],
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
