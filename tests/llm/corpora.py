"""Small test corpora and helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "block bucket cell component component_id counts findings ids kept length lot n n_rows n_tokens n_words offset "
    "pivot position probes rank rate row score sha1 slot start trains verdict vector word"
).split()


def generate_text(
    n_words: int, seed: int, syllables: str = "ta ri mo ne su ka lo vi de pa"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 -- !!",
    "It's  they'll\n\n  DON'T   ",
    "Ünï çödé \xa0 nbsp\u2003em \u0085next\x1f \x00nul e\u0301 ΟΔΟΣ İ",
    "漢字とかな 🙂🙂 mixed ▁mark ▁▁",
    "<|endoftext|> and <s> stay <|startoftext|>text",
    "a" * 30_000,
    " " * 5000 + "b",
    generate_text(30_000, seed=1),
]

# The edge-case texts, followed by a duplicated row and rows with a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (50, generate_text(40, 2)),
    (50, generate_text(40, 2)),
    (None, generate_text(30, 3)),
    (None, None),
]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    return (
        make_df(spark, rows, schema)
        .repartition(3)
        .withColumns({name: lit("extra") for name in CLASHING_NAMES})
    )


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_lowercase_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").encode().lower().decode())


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()
