"""Product table cleaning. No product is dropped, because its sales must still be counted."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmark.functions.casting import cast_exact_int
from tillmark.functions.expressions import any_of, case_when, literal, named_columns
from tillmark.operators.joins import lookup_join
from tillmark.operators.reshaping import deduplicate
from tillmark.schema import (
    CLEAN_TABLES,
    PRODUCT_MEASURES,
    PRODUCTS,
    RAW_PRODUCT_HEADERS,
)
from tillmark.sources.shop import Shop

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"
UNKNOWN_CATEGORY = "unknown"

# English names that take precedence over the translation file.
TRANSLATION_OVERRIDES = {
    UNKNOWN_CATEGORY: UNKNOWN_CATEGORY,
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_food_processors",
}


def cast_nullable_ints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric columns to integers, converting NaN to null, and add a ``bad_number`` flag.

    Fractional, infinite and out-of-range values become null and set the flag for their row.
    """
    has_invalid_value = any_of(
        f"NOT isnan({name}) AND NOT {name} <=> {cast_exact_int(name)}"
        for name in columns
    )
    return df.withColumns(
        {
            "bad_number": F.expr(has_invalid_value),
            **{name: F.expr(cast_exact_int(name)) for name in columns},
        }
    )


def get_latest_translations(translation: DataFrame) -> DataFrame:
    """Return the latest translation per category. The file is edited manually, and later lines override earlier ones."""
    return translation.groupBy(CATEGORY).agg(
        *named_columns(**{ENGLISH_CATEGORY: f"max_by({ENGLISH_CATEGORY}, line_no)"})
    )


def translate(
    df: DataFrame,
    translation: DataFrame,
    overrides: Mapping[str, str] = TRANSLATION_OVERRIDES,
) -> DataFrame:
    """Add the English category name, or null if neither ``overrides`` nor ``translation`` provides one."""
    override_expr = case_when(
        (f"{CATEGORY} = {literal(category)}", english)
        for category, english in overrides.items()
    )
    return lookup_join(
        df, get_latest_translations(translation), CATEGORY, "left"
    ).selectExpr(
        *df.columns,
        f"coalesce({override_expr}, {ENGLISH_CATEGORY}) AS {ENGLISH_CATEGORY}",
    )


def clean_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Fix misspelled column names, fill missing categories, add English names and cast measures to integers.

    Missing measures are not imputed: nothing downstream needs them, and any default would be arbitrary.
    """
    return (
        products.withColumnsRenamed(
            {raw: name for name, raw in RAW_PRODUCT_HEADERS.items()}
        )
        .fillna({CATEGORY: UNKNOWN_CATEGORY})
        .transform(translate, translation)
        .transform(cast_nullable_ints, PRODUCT_MEASURES)
    )


def get_cleaned_products(shop: Shop) -> DataFrame:
    """Return the shop's products, cleaning them first if the table is still raw."""
    is_cleaned = ENGLISH_CATEGORY in shop.products.columns
    return (
        shop.products if is_cleaned else clean_products(shop.products, shop.translation)
    )


def get_cleaned_tables(shop: Shop) -> dict[str, DataFrame]:
    """Return the shop's seven entity tables by name, with the products cleaned."""
    return shop.tables(CLEAN_TABLES) | {PRODUCTS.name: get_cleaned_products(shop)}


def get_product_categories(shop: Shop) -> DataFrame:
    """Return one row per product with its English ``category``."""
    categories = get_cleaned_products(shop).selectExpr(
        "product_id", f"{ENGLISH_CATEGORY} AS category"
    )
    return deduplicate(categories, shop.has_copies, PRODUCTS.key)


def find_untranslated_categories(
    products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Return categories with no English name, flagging those listed in the file with a blank translation."""
    listed_categories = get_latest_translations(translation).selectExpr(
        CATEGORY, "true AS is_listed"
    )
    return (
        clean_products(products, translation)
        .filter(f"{ENGLISH_CATEGORY} IS NULL")
        .groupBy(CATEGORY)
        .agg(*named_columns(n_products="count(DISTINCT product_id)", n_rows="count(*)"))
        .join(listed_categories, CATEGORY, "left")
        .fillna({"is_listed": False})
    )
