"""Boilerplate removal by line deduplication: long lines shared by many documents are kept in only one of them.

Lines are hashed, then range-partitioned and sorted by document and position. A single pass in that order keeps
the lines of the first document for each hash. The results are joined back to the documents as compressed
bitmaps, so individual lines are never shuffled. Only DataFrame functions are used.

The deduplication key is the line with leading and trailing ASCII whitespace trimmed and A-Z lowercased.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    asc,
    bit_count,
    bitwise_not,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    dense_rank,
    desc,
    expr,
    flatten,
    get,
    getbit,
    lag,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.documents import digest, select_texts, apply_text_edits
from tillhouse.operators.joins import find_hot_keys
from tillhouse.storage.scratch import materialize

MIN_CHARS = 40
MIN_DOCUMENTS = 5

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_ALL_KEPT = -1

# Sample one in this many documents to detect hot keys. This affects only partitioning, never the result.
_PROBE_RATE = 32


def build_keep_bitmaps(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    newest_keeps: bool = True,
) -> DataFrame:
    """Return `doc_id`, `n_dropped` and `keep_bitmap` for each document with at least one dropped line.

    Lines whose key has at least `min_chars` code points and occurs in at least `min_documents` documents are
    dropped from all but the document with the largest id (the smallest if `newest_keeps` is false). Duplicates
    within that document are kept. Rows with the same `doc_id` count as one document and share a bitmap.

    Bit i of the bitmap is set if line i is kept. Its 64-bit words are run-length encoded: each entry holds the
    number of all-ones words `skipped`, followed by one word of `bits`. All lines after the last entry
    are kept.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    hot_keys = materialize(_compute_hot_key_stats(lines, newest_keeps))
    # Hot keys are also partitioned by document, so join in the global stats that no single task could compute.
    salted = lines.join(broadcast(hot_keys), "key", "left").withColumn(
        "slice", expr("nvl2(keeper, doc_id, null)")
    )
    doc_order = desc("doc_id") if newest_keeps else asc("doc_id")
    sorted_lines = salted.repartitionByRange("key", "slice").sortWithinPartitions(
        "key", "slice", doc_order, "position"
    )

    key_window = Window.partitionBy("key", "slice")
    ranked = sorted_lines.withColumn(
        "turn", dense_rank().over(key_window.orderBy(doc_order))
    )
    with_doc_counts = ranked.withColumn(
        "holders", coalesce("holders", F.max("turn").over(key_window))
    )
    is_duplicate = coalesce(col("doc_id") != col("keeper"), col("turn") > 1)
    return _encode_bitmaps(
        with_doc_counts.where(is_duplicate & (col("holders") >= min_documents))
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter `text` to the lines kept by `bitmaps`, preserving all other columns of `docs`.

    A null or empty text counts as one empty line and is unchanged. If every line is dropped, the text becomes empty.
    """
    return apply_text_edits(
        docs,
        bitmaps,
        lambda text: {"text": _filter_lines_by_bitmap(text, col("keep_bitmap"))},
    )


def deduplicate_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    newest_keeps: bool = True,
) -> DataFrame:
    """Combine `build_keep_bitmaps` and `apply_bitmaps`, adding or replacing `n_lines` (input count) and `n_dropped`."""

    def rewrite(text: Column) -> dict[str, Column]:
        return {
            "text": _filter_lines_by_bitmap(text, col("keep_bitmap")),
            "n_lines": size(_split_lines(coalesce(text, lit("")))).cast("bigint"),
            "n_dropped": coalesce("n_dropped", lit(0)),
        }

    return apply_text_edits(
        docs,
        materialize(build_keep_bitmaps(docs, min_chars, min_documents, newest_keeps)),
        rewrite,
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = select_texts(docs).select(
        "doc_id", posexplode(_split_lines(col("text"))).alias("position", "line")
    )
    stripped = lines.withColumn("line", btrim("line", lit(_WHITE_SPACE))).where(
        length("line") >= min_chars
    )
    # `lower` is much faster than `translate`, but it also lowercases non-ASCII characters.
    is_ascii = length("line") == octet_length("line")
    key = when(is_ascii, lower("line")).otherwise(
        translate("line", ascii_uppercase, ascii_lowercase)
    )
    return stripped.select(digest(key).alias("key"), "doc_id", "position")


def _compute_hot_key_stats(lines: DataFrame, newest_keeps: bool) -> DataFrame:
    """Compute the exact retained document (`keeper`) and document count (`holders`) for a bounded set of hot keys."""
    sample = lines.where(pmod(xxhash64("doc_id"), _PROBE_RATE) == 0)
    hot_keys = broadcast(find_hot_keys(sample, col("key"), min_rows=3))
    hot_lines = lines.join(hot_keys, col("key") == col("_hot_key"), "left_semi")
    retained_doc_id = F.max("doc_id") if newest_keeps else F.min("doc_id")
    return hot_lines.groupBy("key").agg(
        retained_doc_id.alias("keeper"), count_distinct("doc_id").alias("holders")
    )


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    by_word = dropped_lines.repartition("doc_id").groupBy(
        "doc_id", shiftright("position", 6).alias("word")
    )
    words = by_word.agg(expr("bit_or(shiftleft(1L, position % 64))").alias("dropped"))
    prev_word = lag("word", default=-1).over(
        Window.partitionBy("doc_id").orderBy("word")
    )
    entry = struct(
        "word",
        (col("word") - prev_word - 1).alias("skipped"),
        bitwise_not("dropped").alias("bits"),
    )
    bitmap = transform(
        sort_array(collect_list("entry")), lambda x: x.dropFields("word")
    )
    by_document = words.withColumn("entry", entry).groupBy("doc_id")
    return by_document.agg(
        F.sum(bit_count("dropped")).alias("n_dropped"), bitmap.alias("keep_bitmap")
    )


def _filter_lines_by_bitmap(text: Column, bitmap: Column) -> Column:
    all_ones = lit(_ALL_KEPT).cast("bigint")
    runs = transform(
        bitmap,
        lambda entry: concat(
            array_repeat(all_ones, entry["skipped"]), array(entry["bits"])
        ),
    )

    def filter_lines(words: Column) -> Column:
        def should_keep(_: Column, position: Column) -> Column:
            return (
                getbit(
                    coalesce(get(words, shiftright(position, 6)), all_ones),
                    position % 64,
                )
                == 1
            )

        return array_join(F.filter(_split_lines(text), should_keep), "\n")

    # Pass the bitmap as a lambda argument so it is decoded once per document instead of once per line.
    return when(bitmap.isNull(), text).otherwise(
        transform(array(flatten(runs)), filter_lines)[0]
    )
