"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.llm.lookups import BROADCAST_LIMIT_SETTING

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Disable broadcasts to exercise the join strategies normally used only for large inputs.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *"row own_0 left_doc_id right_doc_id text_hash host words size kept draw node label line removed".split(),
    *"spans hit_words n_words start window part content file weight a.b".split(),
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def table(spark, ddl, rows):
    """Create a DataFrame from tuples. Omitted trailing columns are null."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark, rows):
    """Create a documents DataFrame with every conflicting column added, each set to its own name."""
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def check_passthrough_and_collect(df, *added_columns):
    """Assert that the passthrough columns are unchanged, then return the remaining columns as sorted tuples."""
    assert df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
        *added_columns,
    ]
    rows = [tuple(row) for row in df.collect()]
    assert all(
        row[3 : 3 + len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS for row in rows
    )
    return sort_rows(row[:3] + row[3 + len(CONFLICTING_COLUMNS) :] for row in rows)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(folder, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def generate_words(seed, num_words):
    """Generate reproducible random words. Different seeds are very unlikely to share a phrase."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
