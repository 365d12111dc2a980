"""Word frequency analysis of negative reviews."""

from pyspark.sql import DataFrame

from tillmark.delivery.delays import order_delays
from tillmark.delivery.reviews import MAX_NEGATIVE_SCORE, select_valid_scores
from tillmark.functions.expressions import named_columns
from tillmark.operators.joins import lookup_join
from tillmark.sources.scratch import materialize

_WORDS = r"regexp_extract_all(concat_ws(' ', review_comment_title, review_comment_message), r'\p{L}+', 0)"


def negative_review_words(
    orders: DataFrame, reviews: DataFrame, negative_max: int = MAX_NEGATIVE_SCORE
) -> DataFrame:
    """Count the negative, non-negative and negative-and-late reviews of delivered orders that contain each word.

    A word is a lowercased sequence of letters in the title or message. ``negative_ratio`` is its relative frequency in
    negative reviews divided by that in other reviews, with add-one smoothing to keep rare words near 1.
    """
    reviews_with_text = reviews.filter(
        "review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL"
    )
    tokenized = select_valid_scores(
        reviews_with_text,
        f"array_distinct(transform({_WORDS}, word -> lower(word))) AS words",
    ).distinct()
    counts = materialize(
        lookup_join(
            tokenized,
            order_delays(orders).drop("customer_id"),
            "order_id",
            keys_from=reviews,
        )
        .selectExpr(
            f"review_score <= {negative_max} AS is_negative",
            "delay_days",
            "explode_outer(words) AS word",
        )
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            *named_columns(
                n_negative="count_if(is_negative)",
                n_other="count_if(NOT is_negative)",
                n_negative_late="count_if(is_negative AND delay_days > 0)",
            )
        ),
        "review_words",
    )
    negative_total, other_total = counts.selectExpr(
        "coalesce(sum(n_negative + 1), 1)", "coalesce(sum(n_other + 1), 1)"
    ).first()
    return counts.selectExpr(
        "*",
        f"((n_negative + 1) / {negative_total}L) / ((n_other + 1) / {other_total}L) AS negative_ratio",
    )
