"""The nine ad KPIs and the two rule sets that define them.

``billed`` follows SQL logic: a NULL input makes its test false and a NULL
amount adds nothing.  ``exclusive`` reads every NULL number as 0 first; under
it a bid can never count as a win and money accrues only to order 1.  The
two disagree on ``bid_num_success``, ``ad_num_show``, ``ad_num_click``,
``ad_cost`` and ``ad_payment``.

Counts are long; money is summed first and divided by 1000 once, so the
result does not depend on the order of the additions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BILLED = "billed"
EXCLUSIVE = "exclusive"
RULE_SETS = (BILLED, EXCLUSIVE)

COUNT_METRICS = [
    "request_num_total",
    "request_num_valid",
    "request_num_ad",
    "bid_num_participate",
    "bid_num_success",
    "ad_num_show",
    "ad_num_click",
]
MONEY_METRICS = ["ad_cost", "ad_payment"]
METRICS = COUNT_METRICS + MONEY_METRICS

# The five metrics on which the two rule sets disagree.
DISPUTED_METRICS = ["bid_num_success", "ad_num_show", "ad_num_click", "ad_cost", "ad_payment"]

KPI_INPUT_COLUMNS = [
    "requestmode",
    "processnode",
    "iseffective",
    "isbilling",
    "isbid",
    "iswin",
    "adorderid",
    "winprice",
    "adpayment",
]


def _inputs(rules: str) -> dict[str, Column]:
    if rules == EXCLUSIVE:
        cols = {c: F.coalesce(F.col(c), F.lit(0)) for c in KPI_INPUT_COLUMNS}
        cols["winprice"] = F.coalesce(F.col("winprice"), F.lit(0.0))
        cols["adpayment"] = F.coalesce(F.col("adpayment"), F.lit(0.0))
        return cols
    if rules == BILLED:
        return {c: F.col(c) for c in KPI_INPUT_COLUMNS}
    raise ValueError(f"unknown KPI rule set {rules!r}; expected one of {RULE_SETS}")


def kpi_conditions(rules: str) -> dict[str, tuple[Column, Column | None]]:
    """For each metric, the row condition and (for money) the amount summed."""
    c = _inputs(rules)
    request = c["requestmode"] == 1
    eb = (c["iseffective"] == 1) & (c["isbilling"] == 1)
    common = {
        "request_num_total": (request & (c["processnode"] >= 1), None),
        "request_num_valid": (request & (c["processnode"] >= 2), None),
        "request_num_ad": (request & (c["processnode"] == 3), None),
        "bid_num_participate": (eb & (c["isbid"] == 1), None),
    }
    if rules == BILLED:
        won = eb & (c["iswin"] == 1)
        specific = {
            "bid_num_success": (won & (c["adorderid"] != 0), None),
            "ad_num_show": ((c["requestmode"] == 2) & eb, None),
            "ad_num_click": ((c["requestmode"] == 3) & eb, None),
            "ad_cost": (won, c["winprice"]),
            "ad_payment": (won, c["adpayment"]),
        }
    else:
        x = eb & (c["isbid"] != 1) & (c["iswin"] == 1)
        paid = x & (c["adorderid"] == 1)
        specific = {
            "bid_num_success": (x & (c["adorderid"] != 1), None),
            "ad_num_show": ((c["requestmode"] == 2) & (c["iseffective"] == 1), None),
            "ad_num_click": ((c["requestmode"] == 3) & (c["iseffective"] == 1), None),
            "ad_cost": (paid, c["winprice"]),
            "ad_payment": (paid, c["adpayment"]),
        }
    return {**common, **specific}


def kpi_aggregates(rules: str, prefix: str = "", only: list[str] | None = None) -> list[Column]:
    """The nine aggregate expressions (or those in ``only``), named ``prefix + metric``."""
    out = []
    for name, (cond, amount) in kpi_conditions(rules).items():
        if only is not None and name not in only:
            continue
        if amount is None:
            out.append(F.count_if(F.coalesce(cond, F.lit(False))).alias(prefix + name))
        else:
            total = F.sum(F.when(cond, amount))
            out.append((F.coalesce(total, F.lit(0.0)) / F.lit(1000.0)).alias(prefix + name))
    return out


def kpi_row_flags(rules: str) -> list[Column]:
    """Each row's own contribution: 0/1 for the counts and amount / 1000 for money."""
    out = []
    for name, (cond, amount) in kpi_conditions(rules).items():
        hit = F.coalesce(cond, F.lit(False))
        if amount is None:
            out.append(F.when(hit, F.lit(1)).otherwise(F.lit(0)).alias(name))
        else:
            value = F.coalesce(amount, F.lit(0.0)) / F.lit(1000.0)
            out.append(F.when(hit, value).otherwise(F.lit(0.0)).alias(name))
    return out
