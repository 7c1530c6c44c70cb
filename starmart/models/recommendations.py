"""Product recommendations based on category affinity and product popularity.

The model assumes that a customer picks a category, then a product within it. A category's probability
is its share of the customer's purchased products, smoothed towards its share across all customers.
A product's probability is its share of the category's buyers.

To avoid scoring every customer against the full catalog, products are ranked by buyer count within
groups (the ``shelf`` column): one per category and one global. The best recommendations are always
among the top unpurchased products in the global group and in the categories the customer has bought
from, so only those candidates are scored.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.dedupe import top_per_key
from starmart.operators.joins import (
    broadcast_if_small,
    prefilter_by_batch_keys,
    skew_join,
)
from starmart.operators.ordered import number_rows
from starmart.operators.star import join_date_dimension, with_customer_id
from starmart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    RECOMMENDATIONS,
)
from starmart.settings import BLOCK_ROWS
from starmart.sources import scratch
from starmart.sources.transaction import Counts, Transaction

# Weight of the global prior, as a pseudo-count of purchased products.
SMOOTHING = 10

# ID of the global ranking group. Category groups use the hash of the category name.
_GLOBAL_GROUP = 0

# A customer's ownership of a group's top-ranked products is stored in a 64-bit mask.
_MAX_TOP_RANKS = 64


def get_purchase_history(
    sales: DataFrame, customers: DataFrame, dates: DataFrame, cutoff: date
) -> DataFrame:
    """Return the distinct (``customer_id``, ``product_key``) pairs for sales before ``cutoff``."""
    lines = join_date_dimension(
        sales, dates.where(F.col("date") < cutoff), how="left_semi"
    )
    return (
        with_customer_id(lines, customers)
        .select("customer_id", "product_key")
        .distinct()
    )


def recommend(history: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` catalog products that others have bought but they have not.

    For most customers, each group's top-ranked products provide enough candidates. The few who
    already own nearly all of them fall back to a deeper search of the rankings.
    """
    top_n = min(BLOCK_ROWS.of(history.sparkSession), _MAX_TOP_RANKS)
    purchases = scratch.save(history).rows
    rankings = _rank_products_by_group(purchases, products, top_n)
    ownership = scratch.save(
        _summarize_ownership(
            _join_product_ranks(purchases, rankings.rows), top_n, count
        ),
        deep=F.count_if("goes_deep"),
    )
    score = _purchase_score(rankings.figures["purchases"] or 1)

    candidates = _find_unowned_top_products(
        ownership.rows.where("NOT goes_deep"), rankings, top_n, count
    )
    recommendations = _select_top_recommendations(
        candidates.withColumn("score", score), count
    )
    if fallback_count := ownership.figures["deep"]:
        fallback = ownership.rows.where("goes_deep")
        ranked_purchases = _join_product_ranks(
            prefilter_by_batch_keys(purchases, fallback, "customer_id", fallback_count),
            rankings.rows,
        )
        fallback_candidates = skew_join(
            _find_first_unowned_ranks(fallback, ranked_purchases, top_n, count),
            rankings.rows,
            ["shelf", "rank"],
        )
        # A product can come from both its category and the global group, which underestimates its score.
        deduplicated = fallback_candidates.groupBy("customer_id", "product_key").agg(
            F.max(score).alias("score")
        )
        recommendations = recommendations.unionByName(
            _select_top_recommendations(deduplicated, count)
        )
    return recommendations


def write_recommendations(tx: Transaction, cutoff: date, count: int) -> Counts:
    """Overwrite the ``product_recommendations`` table using the sales before ``cutoff``."""
    sales = tx.read_period(FACT_SALES, last=cutoff)
    history = get_purchase_history(sales, *tx.read_all(DIM_CUSTOMER, DIM_DATE), cutoff)
    metrics = tx.replace(
        RECOMMENDATIONS, recommend(history, tx.read(DIM_PRODUCT), count)
    )
    return {"recommendations": metrics["rows"]}


def _rank_products_by_group(
    purchases: DataFrame, products: DataFrame, top_n: int
) -> scratch.MaterializedResult:
    """Rank each purchased product by ``buyers``, with one row globally and one for its category (``home``).

    ``neighbours`` is a bitmask of the global ``top_n`` products that are in the same category.
    """
    popularity = scratch.save(
        purchases.groupBy("product_key")
        .agg(F.count("*").alias("buyers"))
        .join(
            products.select("product_key", F.xxhash64("category").alias("home")),
            "product_key",
        )
        .withColumn("shelf", F.expr(f"explode(array({_GLOBAL_GROUP}, home))"))
    )
    order_by = [-F.col("buyers"), "product_key"]
    ranked = number_rows(
        popularity.rows,
        "rank",
        order_by,
        by=["shelf"],
        at_most=popularity.count,
        reread_by="product_key",
    )
    group_totals = popularity.rows.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    bestsellers = top_per_key(
        popularity.rows.where("shelf != home"), ["shelf"], order_by, top_n, "rank"
    )
    category_masks = bestsellers.groupBy("home").agg(
        _rank_bitmask(top_n).alias("neighbours")
    )
    return scratch.save(
        skew_join(
            skew_join(ranked, group_totals, "shelf"), category_masks, "home", "left"
        ),
        purchases=F.max("shelf_buyers"),
        leaders=F.count_if(F.col("rank") <= top_n),
    )


def _rank_bitmask(top_n: int) -> Column:
    """Aggregate ranks into a bitmask, setting one bit for each rank present up to ``top_n``."""
    return F.expr(f"bit_or(if(rank <= {top_n}, shiftleft(1L, int(rank - 1)), 0))")


def _join_product_ranks(purchases: DataFrame, rankings: DataFrame) -> DataFrame:
    return skew_join(
        purchases,
        rankings.select("product_key", "shelf", "rank", "neighbours"),
        "product_key",
    )


def _summarize_ownership(
    ranked_purchases: DataFrame, top_n: int, count: int
) -> DataFrame:
    """Summarize each customer's purchases in the global group and in each category they bought from.

    ``elsewhere`` is a bitmask of the global ``top_n`` products already covered by those categories.
    """
    customer_window = Window.partitionBy("customer_id")
    return (
        ranked_purchases.groupBy("customer_id", "shelf")
        .agg(
            F.count("*").alias("owned"),
            _rank_bitmask(top_n).alias("owned_leaders"),
            F.expr(
                f"bit_or(if(shelf = {_GLOBAL_GROUP}, coalesce(neighbours, 0), 0)) AS elsewhere"
            ),
        )
        .withColumn("owned_in_all", F.max("owned").over(customer_window))
        .withColumn(
            "goes_deep",
            F.max(F.bit_count("owned_leaders")).over(customer_window) + count > top_n,
        )
    )


def _find_unowned_top_products(
    ownership: DataFrame, rankings: scratch.MaterializedResult, top_n: int, count: int
) -> DataFrame:
    """Return unowned candidates. If a customer owns n products, a group's top n + ``count`` are sufficient."""
    top_products = broadcast_if_small(
        rankings.rows.where(F.col("rank") <= top_n), rankings.figures["leaders"]
    )
    # Repartition by customer before exploding to avoid shuffling the candidate rows.
    candidate_ranks = (
        ownership.repartition("customer_id")
        .withColumn(
            "rank", F.expr(f"explode(sequence(1L, bit_count(owned_leaders) + {count}))")
        )
        .where("bit_get(owned_leaders | elsewhere, int(rank - 1)) = 0")
    )
    return skew_join(candidate_ranks, top_products, ["shelf", "rank"])


def _find_first_unowned_ranks(
    ownership: DataFrame, ranked_purchases: DataFrame, block_size: int, count: int
) -> DataFrame:
    """Return the first ``count`` unowned ranks per customer and group, searching blocks of ranks in parallel."""
    key_cols = ["customer_id", "shelf"]
    candidate_ranks = (
        ownership.withColumn(
            "start", F.expr(f"explode(sequence(1L, owned + {count}, {block_size}))")
        )
        .repartition(*key_cols, "start")
        .withColumn(
            "rank", F.expr(f"explode(sequence(start, start + {block_size - 1}))")
        )
        .join(ranked_purchases, [*key_cols, "rank"], "left_anti")
    )
    return top_per_key(candidate_ranks, key_cols, ["rank"], count).drop("position")


def _purchase_score(total_purchases: int) -> Column:
    affinity = (
        F.expr("if(shelf = home, owned / shelf_buyers, 0)")
        + SMOOTHING / total_purchases
    )
    return F.col("buyers") * affinity / (F.col("owned_in_all") + SMOOTHING)


def _select_top_recommendations(scored: DataFrame, count: int) -> DataFrame:
    top_products = top_per_key(
        scored, ["customer_id"], [F.desc("score"), "product_key"], count
    )
    return top_products.select(*RECOMMENDATIONS.columns)
