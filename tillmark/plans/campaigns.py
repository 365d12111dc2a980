"""Campaign job: select the three recommended audiences, hold out control groups, and log the assignments."""

import logging

from pyspark.sql import DataFrame

from tillmark.functions.expressions import literal, named_columns
from tillmark.marketing.audiences import (
    reactivation_targets,
    select_second_order_audience,
)
from tillmark.marketing.experiments import assign_holdout_arms
from tillmark.operators.reshaping import union_with_label, union_all
from tillmark.schema import CAMPAIGN_CONTACTS, CUSTOMER_KEY, TIMESTAMP
from tillmark.segmentation.purchases import anchor_date, materialize_purchases
from tillmark.segmentation.rfm import (
    AT_RISK,
    CHAMPIONS,
    TOTALS,
    customer_totals,
    compute_rfm_values,
    score_customers,
)
from tillmark.session import run_concurrently
from tillmark.sources.scratch import materialize, temporary_tables
from tillmark.sources.shop import Shop
from tillmark.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)

ASSIGNMENTS = "assignments"
CAMPAIGNS = ("second_order", "win_back", "free_shipping")

_ASSIGNMENT_KEY = ["campaign", CUSTOMER_KEY]


def build_campaign_audiences(shop: Shop, control_share: float = 0.1) -> DataFrame:
    """Build all campaign audiences from one scoring run, with each customer's experiment arm and any offer category.

    The second-order campaign targets recent one-time buyers, win-back offers at-risk customers their top category
    by spend, and champions get free shipping. Assignments are dated the day after the latest purchase.
    """
    purchases = materialize_purchases(shop)
    totals = materialize(customer_totals(purchases), TOTALS)
    scored = score_customers(compute_rfm_values(totals))
    top_categories = reactivation_targets(scored, purchases, shop).filter(
        "position = 1"
    )
    audiences = (
        select_second_order_audience(scored).select(CUSTOMER_KEY, "segment"),
        top_categories.selectExpr(
            CUSTOMER_KEY, f"{literal(AT_RISK)} AS segment", "category"
        ),
        scored.filter(f"segment = {literal(CHAMPIONS)}").select(
            CUSTOMER_KEY, "segment"
        ),
    )
    assignments = {
        name: assign_holdout_arms(audience, name, control_share)
        for name, audience in zip(CAMPAIGNS, audiences)
    }
    next_day = f"CAST(date_add({literal(anchor_date(totals, 'last_seen_date'))}, 1) AS {TIMESTAMP})"
    return union_with_label(assignments, "campaign").select(
        *_ASSIGNMENT_KEY,
        "segment",
        "category",
        "arm",
        *named_columns(assigned_at=next_day),
    )


@temporary_tables()
def launch_campaigns(
    shop: Shop, contacts: DataFrame, output_dir: str, control_share: float = 0.1
) -> Snapshot:
    """Publish the ``assignments`` not yet in the ``contacts`` log, the updated log, and the contact lists.

    Each list is named after its campaign and excludes the control group. Assignments from earlier runs in the same
    ``output_dir`` are retained until they appear in ``contacts``, so reruns neither duplicate nor lose them.
    """
    draft = Snapshot.current(shop.spark, output_dir).draft()
    assignments = build_campaign_audiences(shop, control_share)
    if ASSIGNMENTS in draft.tables:
        previous_assignments = draft.read(ASSIGNMENTS)
        assignments = union_all(
            [
                previous_assignments,
                assignments.join(previous_assignments, _ASSIGNMENT_KEY, "left_anti"),
            ]
        )
    draft.replace(
        ASSIGNMENTS,
        assignments.join(
            contacts.select(*_ASSIGNMENT_KEY).distinct(), _ASSIGNMENT_KEY, "left_anti"
        ),
    )

    new_assignments = draft.read(ASSIGNMENTS)
    treatment_df = new_assignments.filter("arm = 'treatment'").drop(
        "arm", "assigned_at"
    )
    tables = {
        name: treatment_df.filter(f"campaign = {literal(name)}").drop("campaign")
        for name in CAMPAIGNS
    }
    tables[CAMPAIGN_CONTACTS.name] = union_all(
        [contacts, new_assignments.select(*CAMPAIGN_CONTACTS.columns)]
    )
    run_concurrently(shop.spark, draft.replace, tables)
    counts = new_assignments.groupBy("campaign", "arm").count().collect()
    logger.info("newly drawn in %s: %s", output_dir, sorted(map(tuple, counts)))
    return draft.publish()
