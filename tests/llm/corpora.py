"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """address base_failed body cell col copies count fingerprint held_out host kept
    key line lines matches n_words origin pos range response row score size start words""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words. Different seeds produce distinct texts."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def apply_word_edits(text: str, interval: int, seed: int = 0) -> str:
    """Replace, delete or insert a word every ``interval`` words."""
    rng, result = random.Random(seed), []
    for i, word in enumerate(text.split(), 1):
        result += (
            [word] if i % interval else rng.choice([[f"x{i}"], [], [word, f"y{i}"]])
        )
    return " ".join(result)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty, blank and long texts, ties and duplicates."""
    shared_text = generate_text(1, 70)
    long_text = generate_text(2, 30_000)
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \t\n\x0b\x0c\r ", "a"),
        (4, "one", "b"),
        (5, f"{generate_text(3, 30)}\n{shared_text}", "a"),
        (6, shared_text, "b"),
        (6, shared_text, "b"),
        (6, f"{shared_text} {generate_text(4, 25)}", None),
        (None, shared_text, "a"),
        (None, generate_text(5, 60), "é"),
        (None, None, None),
        (-7, "ÀB Cd e f \U0001f600 \x00 İ ſ\x85g <|endoftext|> é it's \"x\"'", "Z"),
        (8, long_text, "a"),
        (
            9,
            f"{generate_text(6, 40)}\r\n{long_text[100_000:104_000]}\n\n{generate_text(7, 40)}\n",
            "\U0001f600",
        ),
        (10, "z" * 5000, "￿"),
        (2**62, "z" * 300 + " la" * 400, "b"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples and add conflicting columns."""
    padded_rows = [(*row, "a")[:3] for row in rows]
    table = pa.Table.from_struct_array(
        pa.array(padded_rows, pa.struct(DOCUMENT_SCHEMA))
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in rows.columns
        }
    )


def sample(data_root: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{data_root}/sf0.001/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(map(tuple, rows))


def is_earlier(left: int | None, right: int | None) -> bool:
    return left is not None and (right is None or left < right)


def runs_python(rows: DataFrame) -> bool:
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|InArrow", plan))
