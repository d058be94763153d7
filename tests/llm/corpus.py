"""Synthetic texts, labels and URLs for the tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sha",
    "ti",
    "vé",
    "zu",
    "bor",
    "dan",
    "ßel",
    "op",
    "wy",
]

# Placeholders for abusive words.
TOXIC_WORDS = ["grubnik", "snarfle", "plonkard"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two WORDS",
    "two words",
    "É é İ ǅ ſ K",
    "no\u00a0break\u2003here\x1cor\x85there",
    "nul\0byte and\0 more",
    "😀 😀😀 𝒳y 漢字。かな",
    "it's we'll 'RE 12345 ½ <|endoftext|>  \n  end ",
    "x" * 5_000,
]

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "row row_key document verdict kept score label draw size rows shard slot fingerprint first "
    "line place number removed count position host path rule address tokens decoded n_words "
    "n_tokens held_back held_out threshold start end item_id text_key group a.b"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, n_lines: int = 4) -> str:
    lines = [" ".join(words(rng, rng.randint(8, 20))) for _ in range(n_lines)]
    return "\n".join(f"{line.capitalize()}." for line in lines)


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "qxjé"
) -> str:
    """Apply `n_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def edit_distance_last_row(
    pattern: str, text: str, anywhere: bool = False
) -> list[int]:
    """Return the last row of the full edit distance matrix.

    If `anywhere` is true, the match can start at any position in `text` without penalty.
    """
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def make_text_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a multi-partition DataFrame of IDs and texts, plus columns to test name collisions."""
    schema = pa.schema([(id_col, pa.int64()), (text_col, pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_cols = [
        F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS if name != id_col
    ]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_cols)


def with_edge_case_rows(texts: Sequence[str | None]) -> list[tuple]:
    """Enumerate the given and edge-case texts; add a duplicate row, a duplicate ID and null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "same id, but quite another text"),
        (None, texts[2]),
        (None, None),
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def write_input_tables(
    data_dir: Path,
    texts: Sequence[str | None] = (),
    urls: Sequence[str | None] = (),
    items: Sequence[str | None] = (),
    labels: Sequence[tuple] = (),
) -> str:
    """Write Parquet input tables with sequential IDs. `labels` are (doc_id, quality, toxic)."""
    long_type = pa.int64()
    string_type = pa.string()
    int_type = pa.int32()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (i, text, [None, "en", "de"][i % 3], None, None)
                for i, text in enumerate(texts)
            ],
        ),
        "pages": ({"page_id": long_type, "url": string_type}, enumerate(urls)),
        "benchmark": ({"item_id": long_type, "text": string_type}, enumerate(items)),
        "labels": (
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
            labels,
        ),
    }
    data_dir.mkdir(exist_ok=True)
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
