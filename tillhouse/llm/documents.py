"""Shared DataFrame helpers for corpus operators: input normalization, deterministic hashing and bounded sampling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)

from tillhouse.functions.columns import ColumnOrName, exact_column

# Per-document results up to this size are broadcast. Joining larger ones requires shuffling the texts.
MAX_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 32


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a non-null, valid UTF-8 `text`, dropping rows with a null id."""
    return _select_with_doc_id(docs, make_valid_utf8(text_or_empty()))


def select_text_bytes(docs: DataFrame) -> DataFrame:
    """Like `select_texts`, but return each text as UTF-8 bytes."""
    return _select_with_doc_id(docs, text_or_empty().cast("binary"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the minimum value per id in an (id, value) DataFrame. Values are shuffled only if there are duplicate ids."""
    key, value = df.columns
    return (
        df.groupBy(key).agg(F.min(value).alias(value))
        if has_duplicate_ids(df, key)
        else df
    )


def has_duplicate_ids(df: DataFrame, key: str = "doc_id") -> bool:
    return not df.groupBy(key).count().where("count > 1").isEmpty()


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against the materialized `excluded` on `doc_id`, keeping all columns and dropping null ids."""
    excluded_ids = _broadcast_if_small(excluded.select(col("doc_id").alias("unwanted")))
    docs_with_id = docs.where(col("doc_id").isNotNull())
    return docs_with_id.join(
        excluded_ids, docs_with_id["doc_id"] == excluded_ids["unwanted"], "left_anti"
    )


def apply_text_edits(
    docs: DataFrame, edits: DataFrame, rewrite: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Left-join `docs` to the materialized `edits`, then add or replace the columns returned by `rewrite`.

    `rewrite` receives the text column and sees only the columns of `edits`, which avoids name collisions with `docs`.
    """
    record = struct(*map(exact_column, docs.columns)).alias("record")
    records = docs.where(col("doc_id").isNotNull()).select("doc_id", record)
    joined = records.join(_broadcast_if_small(edits), "doc_id", "left")
    fields = {name.lower(): col("record")[name].alias(name) for name in docs.columns}
    updates = {
        name: column.alias(name)
        for name, column in rewrite(col("record")["text"].cast("string")).items()
    }
    return joined.select(*(fields | updates).values())


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Deterministically sample up to `max_rows` rows of `labels` and join them to their texts.

    The sampled labels are broadcast to avoid shuffling the texts.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id"), *labels.columns).limit(max_rows)
    return select_texts(docs).join(broadcast(sampled_labels), "doc_id")


def digest(value: ColumnOrName) -> Column:
    """Return SHA-256 truncated to 128 bits, as a compact key for values too large to shuffle."""
    return unhex(substring(sha2(value, 256), 1, 32))


def deterministic_uniform(*keys: ColumnOrName) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1), so task retries produce the same result."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2.0**52


def _select_with_doc_id(docs: DataFrame, text: Column) -> DataFrame:
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")
    ).where("doc_id is not null")


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    (estimated_bytes,) = df.agg(
        F.sum(octet_length(to_json(struct("*"))) + _BYTES_PER_ROW)
    ).first()
    return broadcast(df) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else df
