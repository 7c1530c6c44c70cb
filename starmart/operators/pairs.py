"""Exact co-occurrence counts for frequent item pairs, for baskets of any size.

Baskets that fit in one block are paired directly. For larger baskets, candidate pairs are pruned:
infrequent items are dropped, and each remaining item's ``min_support - 1`` largest baskets are
deferred. A frequent pair is still generated from the smallest basket that it shares (the prefix filter
of Chaudhuri et al., 2006), and the deferred baskets are then probed only for those candidates. A very
large basket, such as a placeholder order number, therefore generates no candidates of its own. The
remaining items of a large basket are split into blocks that are paired by separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dedupe import top_per_key
from starmart.operators.joins import skew_join
from starmart.settings import BLOCK_ROWS
from starmart.sources import scratch


def frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find ``item`` pairs that co-occur in at least ``min_baskets`` values of ``basket`` (the minimum support).

    Returns ``item_a`` < ``item_b``, the number of ``shared`` baskets, each item's basket count as
    ``baskets_a`` and ``baskets_b``, and the total basket count as ``all_baskets``.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    block_size = BLOCK_ROWS.of(basket_items.sparkSession)
    basket_sizes = scratch.save(
        basket_items.groupBy("basket").count(),
        large=F.count_if(F.col("count") > block_size),
    )
    if basket_sizes.figures["large"]:
        large_baskets = scratch.save(
            basket_sizes.rows.where(F.col("count") > block_size)
        ).rows
        pair_counts, frequent_items = _count_with_large_baskets(
            basket_items, large_baskets, block_size, min_baskets
        )
    else:
        baskets = scratch.save(
            _collect_items(basket_items, "basket").select("items")
        ).rows
        pair_counts = _sum_pair_counts(_pairs_within_blocks(baskets))
        frequent_items = _frequent_items(_explode_items(baskets), min_baskets)

    pairs = pair_counts.where(F.col("shared") >= min_baskets)
    for side in "ab":
        pairs = skew_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
        )
    return pairs.withColumn("all_baskets", F.lit(basket_sizes.count).cast("bigint"))


def _count_with_large_baskets(
    basket_items: DataFrame, large_baskets: DataFrame, block_size: int, min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the basket counts of all candidate pairs and of the frequent items."""
    small_baskets = scratch.save(
        _collect_items(
            skew_join(basket_items, large_baskets, "basket", "left_anti"), "basket"
        ).select("items")
    ).rows
    members = scratch.save(
        skew_join(basket_items, large_baskets, "basket", "left_semi")
        .select("basket", "item")
        .distinct()
    ).rows
    frequent_items = scratch.save(
        _frequent_items(
            _explode_items(small_baskets).union(members.select("item")), min_support
        )
    ).rows

    basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    members = scratch.save(
        skew_join(
            skew_join(members, frequent_items, "item", "left_semi"),
            basket_sizes,
            "basket",
        )
    ).rows
    deferred = top_per_key(
        members, ["item"], [F.desc("size"), "basket"], min_support - 1
    ).select("basket", "item")
    prefix_items = members.join(deferred, ["basket", "item"], "left_anti")
    prefix_items = prefix_items.withColumn(
        "block", F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / block_size))
    )
    blocks = _collect_items(prefix_items, "basket", "block")

    within_block_pairs = _pairs_within_blocks(
        small_baskets.union(blocks.select("items"))
    )
    candidates = scratch.save(
        _sum_pair_counts(within_block_pairs.union(_pairs_across_blocks(blocks)))
    ).rows
    return (
        _sum_pair_counts(
            candidates.union(
                _pairs_in_deferred_baskets(candidates, deferred, members, min_support)
            )
        ),
        frequent_items,
    )


def _collect_items(members: DataFrame, *by: str) -> DataFrame:
    return members.groupBy(*by).agg(F.collect_set("item").alias("items"))


def _explode_items(baskets: DataFrame) -> DataFrame:
    return baskets.select(F.explode("items").alias("item"))


def _frequent_items(items: DataFrame, min_support: int) -> DataFrame:
    return (
        items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .where(F.col("baskets") >= min_support)
    )


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.sum("shared").alias("shared"))


def _pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    return (
        blocks.selectExpr("explode(items) AS item_a", "items")
        .selectExpr("item_a", "explode(items) AS item_b", "1L AS shared")
        .where("item_a < item_b")
    )


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    """Generate the item pairs between each block and the preceding blocks of the same basket."""
    later_blocks = blocks.where("block > 0").selectExpr(
        "basket", "explode(sequence(0, block - 1)) AS block", "items AS others"
    )
    return (
        later_blocks.join(blocks, ["basket", "block"])
        .selectExpr("explode(items) AS one", "others")
        .selectExpr("one", "explode(others) AS other")
        .selectExpr(
            "least(one, other) AS item_a",
            "greatest(one, other) AS item_b",
            "1L AS shared",
        )
    )


def _pairs_in_deferred_baskets(
    candidates: DataFrame, deferred: DataFrame, members: DataFrame, min_support: int
) -> DataFrame:
    """For each candidate that can still be frequent, return one row per shared basket deferred for either item."""
    deferred_by_item = deferred.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        candidates = skew_join(
            candidates,
            deferred_by_item.toDF(f"item_{side}", f"held_{side}"),
            f"item_{side}",
        )
    probes = (
        candidates.withColumn("held", F.array_union("held_a", "held_b"))
        .where(F.col("shared") + F.size("held") >= min_support)
        .selectExpr("item_a", "item_b", "explode(held) AS basket")
    )
    for side in "ab":
        side_members = members.selectExpr("basket", f"item AS item_{side}")
        probes = skew_join(
            probes, side_members, ["basket", f"item_{side}"], "left_semi"
        )
    return probes.selectExpr("item_a", "item_b", "1L AS shared")
