"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import create_df
from tillhouse import llm

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "record key slice draw count shard slot fingerprint component_id node n_dropped n_lines keep_bitmap position "
    "start end spans pool size score kept log_weight label toxic quality item_id unwanted _position _salt a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "\n\n",
    "word",
    "É İ ß ǅ 漢字 😀 x y\x85z",
    "nul\x00byte \x0b\x0c\x1c end",
]


def generate_text(seed, num_words: int, vocab_size: int = 2000) -> str:
    rng = random.Random(seed)
    return " ".join(
        _make_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def create_documents_df(spark, texts, partitions: int = 3):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts, which use their index as the ID."""
    records = [
        entry if isinstance(entry, tuple) else (index, entry)
        for index, entry in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", *records).repartition(
        partitions, "doc_id"
    )


def with_conflicting_columns(df):
    extra_columns = [
        lit(None if i % 2 else "x").cast("string").alias(name)
        for i, name in enumerate(CONFLICTING_COLUMN_NAMES)
    ]
    return df.select("*", *extra_columns)


def collect_by_id(df, *columns) -> dict:
    """Collect `columns` into a dict keyed by `df`'s first column, which must be unique. Multiple columns yield tuples."""
    records = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        record[0]: record[1] if len(columns) == 1 else tuple(record[1:])
        for record in records
    }
    assert len(values_by_id) == len(records)
    return values_by_id


def read_column_by_id(data_dir: str, table: str, column: str = "text") -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(
            arrow_table.column(0).to_pylist(),
            arrow_table[column].to_pylist(),
            strict=True,
        )
    )


def write_tables(output_dir: Path, **tables) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


def read_reference_sql(name: str) -> str:
    return Path(llm.__file__).with_name("sql").joinpath(f"{name}.sql").read_text()


def brute_force_components(nodes, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, using pairwise comparison."""
    component_by_node = {}
    for root in sorted(nodes):
        frontier = {root} - component_by_node.keys()
        while frontier:
            component_by_node |= dict.fromkeys(frontier, root)
            frontier = {
                b
                for b in nodes
                if b not in component_by_node and any(has_edge(a, b) for a in frontier)
            }
    return component_by_node


def _make_word(word_id: int) -> str:
    syllables = ["ba", "ko", "mi", "tu", "ré", "sha", "len", "vo", "di", "ßu"]
    return "".join(syllables[int(digit)] for digit in str(word_id))
