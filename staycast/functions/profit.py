"""Business metric: the expected profit of a retention offer based on a forecast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, lit, try_divide, when

from staycast.functions.numeric import clamp
from staycast.functions.targets import HORIZON

# Offer parameters: the maximum days of added retention, the cost as a fraction of the spend over those days,
# the fraction of the optimal cost below which the response rate is 0, and the timing error tolerance in days.
EXTRA_DAYS = 30
COST_SHARE = 0.01
RESPONSE_FLOOR = 0.1
TIMING_SIGMA = 15


def offer_profit_terms(
    days: Column, spend: Column, actual_days: Column, actual_spend: Column
) -> dict[str, Column]:
    """Return an offer's profit and its intermediate terms, all null if any input is null.

    An account that is forecast to churn gets an offer proportional to its forecast daily ``spend``.
    The response rate rises as the offer's cost approaches the optimal cost for the actual spend, and
    the added retention grows as the forecast ``days`` approach ``actual_days``.
    """
    no_offer = days == HORIZON
    cost = when(no_offer, 0.0).otherwise(COST_SHARE * EXTRA_DAYS * spend)
    optimal_cost = when(no_offer, 0.0).otherwise(COST_SHARE * EXTRA_DAYS * actual_spend)
    cost_ratio = coalesce(try_divide(cost, optimal_cost), lit(0.0))
    response_rate = clamp(
        (cost_ratio - RESPONSE_FLOOR) / (1 - RESPONSE_FLOOR), 0.0, 1.0
    )
    timing_factor = exp(-F.pow(days - actual_days, 2) / (2 * TIMING_SIGMA**2))
    extra_days = when(no_offer | (actual_days == HORIZON), 0.0).otherwise(
        EXTRA_DAYS * timing_factor
    )
    residual_value = extra_days * actual_spend
    terms = {
        "cost": cost,
        "optimal_cost": optimal_cost,
        "response_rate": response_rate,
        "extra_days": extra_days,
        "residual_value": residual_value,
        "profit": response_rate * residual_value - cost,
    }
    has_all_inputs = (
        days.isNotNull()
        & spend.isNotNull()
        & actual_days.isNotNull()
        & actual_spend.isNotNull()
    )
    return {name: when(has_all_inputs, term) for name, term in terms.items()}
