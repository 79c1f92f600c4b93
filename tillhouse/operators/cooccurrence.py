"""Exact co-occurrence counts for frequent item pairs, without enumerating every pair in a large basket.

Pairs in small baskets (at most one tile) are enumerated directly. For large baskets, three optimizations reduce
the work without losing any frequent pair:

* Support pruning: an item in fewer than `min_support` baskets cannot be in a frequent pair and is dropped first.
* Prefix filtering (Chaudhuri et al., "A Primitive Operator for Similarity Joins in Data Cleaning", 2006):
  up to `min_support - 1` large baskets are pruned for each item, largest first. The smallest basket that a
  frequent pair shares is pruned for neither item, so the pair still becomes a candidate, and pruned baskets are
  only probed for candidate pairs. A basket that contains the whole catalogue generates no candidates.
* Tiling: the rest of each basket is split into tiles of bounded size, and tile pairs are distributed across tasks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    array_union,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.session import map_concurrently, get_shuffle_partitions
from tillhouse.storage.scratch import materialize

TILE_SIZE = 64


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Find the item pairs `a` < `b` that co-occur in at least `min_support` baskets.

    `basket_items` holds non-null (basket, item) rows, may contain duplicates, and is read several times. The result
    includes basket counts for the pair (`shared`), each item (`baskets_a`, `baskets_b`) and overall (`all_baskets`).
    """
    if min_support < 1:
        raise ValueError("min_shared must be at least 1")
    small, large = _split_by_size(basket_items, tile_size)
    occurrences = small.select(explode("items").alias("item")).unionByName(
        large.select("item")
    )
    support = materialize(
        occurrences.groupBy("item").count().where(col("count") >= min_support)
    )

    frequent = lookup_join(large, support, "item", "left_semi")
    pruned = materialize(_largest_baskets(frequent, min_support - 1))
    prefix_items = lookup_join(frequent, pruned, "item", "left").where(
        "array_contains(baskets, basket) is not true"
    )
    candidates = _pairs_within_tiles(small).unionByName(
        _tiled_pairs(prefix_items, tile_size)
    )
    pair_counts = _add_pruned_counts(
        candidates.groupBy("a", "b").agg(count("*").alias("shared")),
        pruned,
        large,
        min_support,
    )

    pairs = pair_counts.where(col("shared") >= min_support)
    with_support = lookup_join(
        lookup_join(pairs, support.toDF("a", "baskets_a"), "a"),
        support.toDF("b", "baskets_b"),
        "b",
    )
    return with_support.withColumn(
        "all_baskets", lit(small.count() + large.select("basket").distinct().count())
    )


def _split_by_size(basket_items: DataFrame, tile_size: int) -> list[DataFrame]:
    """Return small baskets as arrays of distinct `items`, and large baskets as distinct (basket, item, size) rows."""
    sizes = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .where(col("size") > tile_size)
    )
    small = (
        lookup_join(basket_items, sizes, "basket", "left_anti")
        .groupBy("basket")
        .agg(collect_set("item").alias("items"))
    )
    large = lookup_join(basket_items, sizes, "basket").distinct()
    return map_concurrently(
        basket_items.sparkSession, materialize, [small.drop("basket"), large]
    )


def _largest_baskets(large: DataFrame, limit: int) -> DataFrame:
    """Collect the `limit` largest baskets of each item into an array."""
    rank = row_number().over(Window.partitionBy("item").orderBy(desc("size"), "basket"))
    largest = large.withColumn("rank", rank).where(col("rank") <= limit)
    return largest.groupBy("item").agg(collect_list("basket").alias("baskets"))


def _tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Split each basket into tiles and generate the item pairs within and across its tiles."""
    tile_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    with_tile = lookup_join(basket_items, tile_counts, "basket").withColumn(
        "tile", pmod(xxhash64("item"), "tiles") + 1
    )
    # A small input expands into many pairs, so the partition count must not be derived from input size.
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    partitioned = with_tile.repartition(num_partitions, "basket", "tile")
    tiles = partitioned.groupBy("basket", "tile", "tiles").agg(
        collect_list("item").alias("items")
    )

    replicated = tiles.withColumn("partner", explode(sequence(lit(1), "tiles"))).where(
        "partner != tile"
    )
    tile_pair_key = struct(
        "basket", least("tile", "partner"), greatest("tile", "partner")
    ).alias("meeting")
    keyed_tiles = replicated.select(tile_pair_key, "items").repartition(
        num_partitions, "meeting"
    )
    tile_pairs = keyed_tiles.groupBy("meeting").agg(collect_list("items").alias("both"))
    cross_tile_pairs = (
        tile_pairs.select(
            explode(get("both", 0)).alias("x"), get("both", 1).alias("others")
        )
        .select("x", explode("others").alias("y"))
        .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
    )
    return _pairs_within_tiles(tiles).unionByName(cross_tile_pairs)


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    exploded = tiles.select(explode("items").alias("a"), "items")
    return exploded.select("a", explode("items").alias("b")).where("a < b")


def _add_pruned_counts(
    candidates: DataFrame, pruned: DataFrame, large: DataFrame, min_support: int
) -> DataFrame:
    """Add to each pair's count the baskets that contain both items but were pruned for either of them."""
    with_a = lookup_join(candidates, pruned.toDF("a", "of_a"), "a", "left")
    with_both = lookup_join(with_a, pruned.toDF("b", "of_b"), "b", "left")
    # Null if either item has no large basket, in which case there is nothing to probe.
    pruned_baskets = array_union("of_a", "of_b")
    viable_pairs = with_both.where(
        col("shared") + zeroifnull(array_size(pruned_baskets)) >= min_support
    )

    other_item = when(array_contains("of_a", col("basket")), col("b")).otherwise(
        col("a")
    )
    exploded = viable_pairs.withColumn("basket", explode_outer(pruned_baskets))
    probes = exploded.select("a", "b", "shared", "basket", other_item.alias("item"))
    probed = lookup_join(
        probes,
        large.select("basket", "item", lit(True).alias("hit")),
        ["basket", "item"],
        "left",
    )
    return probed.groupBy("a", "b").agg(
        (F.max("shared") + count("hit")).alias("shared")
    )
