"""Category co-purchase and cross-sell analysis.

Categories are the English names from the manually maintained translation table, so each customer has at most
a few dozen rows here, regardless of their order count.
"""

from collections.abc import Sequence

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.errors import DataQualityError
from tillmark.functions.arithmetic import money_sum, ratio
from tillmark.functions.expressions import literal, named_columns, over
from tillmark.operators.joins import lookup_join
from tillmark.operators.reshaping import deduplicate
from tillmark.quality.products import (
    ENGLISH_CATEGORY,
    UNKNOWN_CATEGORY,
    get_cleaned_products,
    get_product_categories,
)
from tillmark.schema import ITEMS, CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT
from tillmark.segmentation.views import compute_order_category_spend
from tillmark.sources.scratch import materialize
from tillmark.sources.shop import Shop

# Upper bound on the size of a category vector, and therefore on each dimension of the co-purchase matrix.
MAX_CATEGORIES = 5000


def get_valid_categories(shop: Shop) -> DataFrame:
    """Return each product's ``category``, excluding products whose category is unknown or untranslated."""
    return get_product_categories(shop).filter(
        f"category <> {literal(UNKNOWN_CATEGORY)}"
    )


def list_category_names(shop: Shop) -> list[str]:
    """Return the sorted, distinct names in :func:`get_valid_categories`. Raise if they exceed ``MAX_CATEGORIES``."""
    categories = get_cleaned_products(shop).filter(
        f"{ENGLISH_CATEGORY} <> {literal(UNKNOWN_CATEGORY)}"
    )
    names = (
        categories.select(ENGLISH_CATEGORY)
        .distinct()
        .orderBy(ENGLISH_CATEGORY)
        .take(MAX_CATEGORIES + 1)
    )
    if len(names) > MAX_CATEGORIES:
        raise DataQualityError(
            f"the products have more than {MAX_CATEGORIES} categories"
        )
    return [name for (name,) in names]


def get_purchased_categories(purchases: DataFrame, shop: Shop) -> DataFrame:
    """Return one row per purchase and valid category, with the ``spend`` on that category."""
    return purchases.join(
        compute_order_category_spend(
            shop.items, get_valid_categories(shop), shop.has_copies
        ),
        "order_id",
    )


def compute_category_spend(
    customers: DataFrame, purchases: DataFrame, shop: Shop
) -> DataFrame:
    """Compute total spend and latest purchase date per customer and valid category.

    Purchases and then items are filtered to ``customers`` before the category lookup and aggregation.
    """
    orders = lookup_join(
        purchases.select("order_id", CUSTOMER_KEY, PURCHASED_AT),
        customers.select(CUSTOMER_KEY),
        CUSTOMER_KEY,
    )
    items = lookup_join(
        shop.items.select(*ITEMS.key, "product_id", "price"),
        materialize(orders, "purchases"),
        "order_id",
    )
    return (
        lookup_join(
            deduplicate(items, shop.has_copies),
            get_valid_categories(shop),
            "product_id",
            keys_from=shop.items,
        )
        .groupBy(CUSTOMER_KEY, "category")
        .agg(
            *named_columns(
                spend=money_sum("price"), last_bought=f"date(max({PURCHASED_AT}))"
            )
        )
    )


def collect_category_sets(purchased_categories: DataFrame) -> DataFrame:
    """Aggregate :func:`get_purchased_categories` into a sorted array of distinct ``categories`` per customer."""
    return purchased_categories.groupBy(CUSTOMER_KEY).agg(
        *named_columns(categories="sort_array(collect_set(category))")
    )


def co_purchases(category_sets: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Count shared buyers, with one row per pair of purchased category and ``vocabulary`` category.

    Customers from :func:`collect_category_sets` are grouped by category set, and each set is encoded as a sparse
    multi-hot vector. A category's matrix row is the weighted sum of the vectors that contain it. This avoids
    generating pairs per customer and shuffles only one vector per category and partition.
    """
    # CountVectorizerModel rejects an empty vocabulary, even when there is nothing to encode.
    encoder = CountVectorizerModel.from_vocabulary(
        list(vocabulary) or [""], "categories", "bought"
    )
    distinct_sets = encoder.transform(
        category_sets.groupBy("categories").agg(*named_columns(n="count(*)"))
    )
    matrix = (
        distinct_sets.selectExpr(
            "n", "bought", "posexplode(categories) AS (place, from_category)"
        )
        .groupBy("from_category")
        .agg(
            vector_to_array(Summarizer.normL1(F.col("bought"), F.col("n"))).alias(
                "common"
            ),
            *named_columns(n_from="sum(n)", n_first="sum(IF(place = 0, n, 0))"),
        )
    )
    # n_first counts each customer exactly once, under their first category.
    vocabulary_expr = f"array({', '.join(map(literal, vocabulary))})"
    return (
        matrix.selectExpr("*", f"sum(n_first) {over()} AS n_persons")
        .selectExpr(
            "from_category",
            "n_persons",
            "n_from",
            "posexplode(common) AS (place, n_both)",
        )
        .selectExpr(
            "from_category",
            f"string({vocabulary_expr}[place]) AS to_category",
            "n_persons",
            "n_from",
            # The maximum of a matrix column is its diagonal entry, which is the category's total buyer count.
            f"bigint(max(n_both) {over(['place'])}) AS n_to",
            "bigint(n_both) AS n_both",
        )
    )


def compute_category_cross_sell(matrix: DataFrame) -> DataFrame:
    """Compute confidence and lift for pairs of different categories in :func:`co_purchases` that share a buyer."""
    return matrix.filter("n_both > 0 AND from_category <> to_category").selectExpr(
        "* EXCEPT (n_persons)",
        f"{ratio('n_both', 'n_from')} AS confidence",
        f"{ratio('n_both', 'n_from')} * {ratio('n_persons', 'n_to')} AS lift",
    )
