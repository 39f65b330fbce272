"""Small test corpora. All texts, URLs and vectors are synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rayfold.llm.tables import TABLE_SCHEMAS
from rayfold.runtime import create_local_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key kept listed_key row guess score digest content fingerprint component topic draw probability selected cell "
    "document count gram trusted toxic fold words scan start length offset host path rule verdict payload block "
    "word word_no with.dot `quoted"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two words",
    "12345 !!!",
    "İstanbul ǅ ß 漢字 😀 e\u0301",
    "wide\u00a0 spaces\u3000 and\u2028 breaks\u0085 here \x00\x1f ",
    "<|endoftext|> it's  <|endoftext|>\n\n we'll",
    "ab" * 30_000,
]


def table(spark: SparkSession, table_name: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame with the named table's schema, padding missing trailing columns with nulls."""
    n_columns = len(TABLE_SCHEMAS[table_name].split(", "))
    return create_local_df(
        spark,
        [(*row, *[None] * (n_columns - len(row))) for row in rows],
        TABLE_SCHEMAS[table_name],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ne ri mo sul ven dor ka"
) -> str:
    """Generate `n_words` random words of one to three syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Build rows with edge-case texts, a very long text, nulls in every column, a duplicate row and a duplicate ID."""
    rows = [
        (900 + index, text, "en", "odd") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (920, generate_text(920, 30), "en", "odd")
    null_id_rows = [
        (None, generate_text(921, 30), "en", "odd"),
        (None, None, None, None),
    ]
    duplicate_id_rows = [
        (922, generate_text(922, 30), None, "odd"),
        (922, generate_text(923, 30), "en", None),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *null_id_rows,
        *duplicate_id_rows,
        (924, generate_text(924, 40_000), "en", "odd"),
    ]


def records(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sort_null_safe(map(tuple, df.select(*columns or "*").collect()))


def sort_null_safe(rows) -> list[tuple]:
    """Sort tuples by their repr so that rows containing nulls can be compared."""
    return sorted(rows, key=repr)


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a Parquet table from `data_dir` as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the corpus tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))
