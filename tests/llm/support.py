"""Small test corpora and helpers. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t\r\x0b\x0c",
    "one",
    "Ünï çödé 梦梦 😀 no\u00a0break \u2028 line \x00 nul",
    "same same same same same same same same same same same same",
    "A line\n\nA line\n \n \nA line\r\nA line",
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "version",
    "data",
    "start",
    "key",
    "found",
    "host",
    "measures",
    "a.b",
]


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}z" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for edit in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{edit}"
    return " ".join(words)


def documents(spark, texts):
    """Create a DataFrame of ``doc_id`` and ``text`` from a list of texts or (ID, text) pairs."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    columns = [[pair[field] for pair in pairs] for field in (0, 1)]
    return spark.createDataFrame(pa.table(columns, schema=schema))


def fail_first_task_attempt(df):
    """Return the same rows, injecting a failure into the first attempt of each task reading them."""

    @F.udf("boolean")
    def fail_unless_retry(_):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of a task")
        return True

    return df.where(fail_unless_retry("doc_id"))


def with_conflicting_columns(df, *extra_cols):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in [*CONFLICTING_COLUMNS, *extra_cols])
    )


def keeps_clashing_columns(row):
    return [row[name] for name in CONFLICTING_COLUMNS] == CONFLICTING_COLUMNS


def evaluate_column(spark, texts, column):
    """Evaluate ``column`` for each text, with duplicated rows and conflicting column names."""
    df = with_conflicting_columns(documents(spark, [*enumerate(texts)] * 2))
    rows = sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    assert rows[0::2] == rows[1::2]
    return [row[1] for row in rows[0::2]]


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def load_sample_texts(data_dir):
    return {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }


def collect_by_id(df):
    return {row[0]: tuple(row[1:]) for row in df.collect()}
