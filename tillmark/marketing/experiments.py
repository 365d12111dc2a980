"""A/B testing for marketing campaigns."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from tillmark.functions.arithmetic import percent
from tillmark.functions.expressions import is_in, literal, named_columns
from tillmark.functions.statistics import chi_square_p_value, two_proportion_chi_square
from tillmark.operators.joins import lookup_join
from tillmark.schema import CUSTOMER_KEY
from tillmark.segmentation.purchases import PURCHASED_AT

ARMS = ("treatment", "control")

_HASH_BUCKETS = 1_000_000


def assign_holdout_arms(
    customers: DataFrame, campaign: str, control_share: float = 0.1
) -> DataFrame:
    """Add an ``arm`` column that assigns each customer to treatment or control.

    Assignment depends only on a hash of the campaign and customer key, so it is stable across runs and as new
    customers are added, and different campaigns get independent control groups.
    """
    if not 0 <= control_share <= 1:
        raise ValueError("control_share must lie between 0 and 1")
    bucket = f"pmod(xxhash64({literal(campaign)}, {CUSTOMER_KEY}), {_HASH_BUCKETS})"
    return customers.selectExpr(
        "*",
        f"IF({bucket} < {round(control_share * _HASH_BUCKETS)}, 'control', 'treatment') AS arm",
    )


def compute_min_detectable_uplift(
    rates: DataFrame,
    control_share: float = 0.1,
    significance: float = 0.05,
    power: float = 0.8,
) -> DataFrame:
    """Compute the minimum detectable uplift, in percentage points, per row of ``compute_reactivation_rates``.

    Uses the normal approximation at the segment's baseline return rate, and is null when that rate is 0% or 100%.
    A campaign with a smaller expected uplift is not worth testing on that segment alone.
    """
    z = NormalDist().inv_cdf(1 - significance / 2) + NormalDist().inv_cdf(power)
    variance = "nullif(pct_returned * (100 - pct_returned), 0)"
    effective_size = f"n_customers * {literal(control_share * (1 - control_share))}"
    return rates.selectExpr(
        "segment",
        "n_customers",
        "pct_returned",
        f"{literal(z)} * sqrt({variance} / ({effective_size})) AS detectable_points",
    )


def assignments(contacts: DataFrame) -> DataFrame:
    """Return the earliest valid assignment per customer and campaign. Ties go to control, which sorts first."""
    return (
        contacts.filter(
            f"{CUSTOMER_KEY} IS NOT NULL AND assigned_at IS NOT NULL AND {is_in('arm', ARMS)}"
        )
        .groupBy(CUSTOMER_KEY, "campaign")
        .agg(*named_columns(draw="min(struct(assigned_at, arm))"))
        .select(CUSTOMER_KEY, "campaign", "draw.*")
    )


def evaluate_ab_test(
    contacts: DataFrame, purchases: DataFrame, window_days: int = 90
) -> DataFrame:
    """Compute conversions per arm, uplift and p-value for each campaign.

    A customer converts by purchasing within ``window_days`` of assignment. All assigned customers are counted,
    including those missing from the shop's data. Reads ``purchases`` twice.
    """
    arm_assignments = assignments(contacts)
    in_window = f"{PURCHASED_AT} > assigned_at AND {PURCHASED_AT} <= assigned_at + INTERVAL {window_days} DAYS"
    conversions = (
        lookup_join(purchases, arm_assignments, CUSTOMER_KEY)
        .filter(in_window)
        .select(CUSTOMER_KEY, "campaign", "arm")
        .distinct()
    )
    events = arm_assignments.selectExpr("campaign", "arm", "false AS converted").union(
        conversions.selectExpr("campaign", "arm", "true")
    )
    count_exprs = {
        **{f"n_{arm}": f"count_if(arm = '{arm}' AND NOT converted)" for arm in ARMS},
        **{
            f"converted_{arm}": f"count_if(arm = '{arm}' AND converted)" for arm in ARMS
        },
    }
    treatment_cols = ("converted_treatment", "n_treatment")
    control_cols = ("converted_control", "n_control")
    return (
        events.groupBy("campaign")
        .agg(*named_columns(**count_exprs))
        .selectExpr(
            "*",
            f"{two_proportion_chi_square(*treatment_cols, *control_cols)} AS chi_square",
        )
        .selectExpr(
            "* EXCEPT (chi_square)",
            f"{percent(*treatment_cols)} - {percent(*control_cols)} AS uplift_points",
            f"{chi_square_p_value('chi_square', '1')} AS p_value",
        )
    )
