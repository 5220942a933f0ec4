"""Small synthetic corpora and shared test helpers."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "range",
    "run",
    "content",
    "words",
    "n_words",
    "fingerprint",
    "text_hash",
    "score",
    "rejected",
    "verdict",
    "held_out",
    "count",
    "position",
    "digest",
    "payload",
    "_salt",
    "odd.name",
)


def with_conflicting_columns(rows):
    return rows.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def table(spark, rows, **column_types):
    """Build a multi-partition DataFrame from tuples and add the conflicting columns."""
    columns = {
        name: pa.array([row[index] for row in rows], data_type)
        for index, (name, data_type) in enumerate(column_types.items())
    }
    return with_conflicting_columns(
        spark.createDataFrame(pa.table(columns)).repartition(3)
    )


def make_documents_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def read_stored_rows(data_dir, table_name, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def random_text(seed, num_words):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(num_words))


def edge_case_rows():
    """Return rows with null and duplicate ids, and null, blank, very long or non-Latin texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "?! ^ ^^ 1^"),
        (6, "Ünïcode ÉCOLE İstanbul KelvinK 東京 😀 no break é \x00nul \x1c"),
        (7, random_text(7, 60_000)),
        (8, "x" * 20_000),
        (9, "the same row twice"),
        (9, "the same row twice"),
        (9, "another text under that id"),
        (None, "a text without an id"),
        (-(2**63), "The  SAME\trow\r\ntwice"),
    ]


def split_alphanumeric_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def split_on_whitespace(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def collect_sorted_tuples(df, *columns):
    """Collect the given columns as tuples, sorted in a null-safe order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows):
    return sorted(rows, key=repr)


def find_python_plan_nodes(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"\w*(?:Python|Pandas|Arrow|ExistingRDD)\w*", plan)
