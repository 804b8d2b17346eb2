"""Consistency checks on derived amounts in the cleansed fact tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from shelfmill.concurrency import run_concurrently
from shelfmill.functions.reporting import total
from shelfmill.operators.cleanse import Cleanser
from shelfmill.operators.frames import union_all
from shelfmill.plans.channels import get_canonical_column_map
from shelfmill.plans.lake import Lake
from shelfmill.plans.tables import FACTS

# Expected formula for each derived amount. A table is checked only for the amounts it contains.
EQUATIONS = {
    "ext_sales_price": "quantity * sales_price",
    "ext_list_price": "quantity * list_price",
    "ext_wholesale_cost": "quantity * wholesale_cost",
    "ext_discount_amt": "ext_list_price - ext_sales_price",
    "net_paid": "ext_sales_price - coupon_amt",
    "net_paid_inc_tax": "net_paid + ext_tax",
    "net_paid_inc_ship": "net_paid + ext_ship_cost",
    "net_paid_inc_ship_tax": "net_paid_inc_ship + ext_tax",
    "net_profit": "net_paid - ext_wholesale_cost",
    "return_amount": "refunded_cash + reversed_charge + store_credit",
    "return_amt_inc_tax": "return_amount + return_tax",
    "net_loss": "return_tax + fee + return_ship_cost",
}


def _find_mismatches(cleanser: Cleanser) -> DataFrame:
    fact = cleanser.spec
    measures = {
        name: fact.field(column)
        for name, column in get_canonical_column_map(fact).items()
        if fact.field(column).filled
    }
    valid_df = cleanser.valid(
        *(f"{cleanser.read(field)} AS {name}" for name, field in measures.items())
    )
    filled_df = valid_df.selectExpr(
        *(f"coalesce({name}, 0) AS {name}" for name in measures),
        *(f"{name} IS NULL AS no_{name}" for name in measures),
    )

    check_exprs, summary_exprs = [], []
    for amount in filter(measures.__contains__, EQUATIONS):
        terms = [amount, *re.findall(r"\w+", EQUATIONS[amount])]
        check_exprs += [
            f"abs({amount} - ({EQUATIONS[amount]})) AS {amount}_gap",
            f"{' OR '.join(f'no_{term}' for term in terms)} AS {amount}_filled",
        ]
        summary_exprs.append(
            f"struct('{fact.name}' AS table_name, '{measures[amount].name}' AS column_name, "
            f"count(*) AS line_count, count_if({amount}_gap > 0) AS mismatch_count, "
            f"count_if({amount}_gap > 0 AND {amount}_filled) AS filled_count, "
            f"{total(f'{amount}_gap')} AS total_gap)"
        )
    return filled_df.selectExpr(*check_exprs).selectExpr(
        f"inline(array({', '.join(summary_exprs)}))"
    )


def amount_consistency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each derived amount, count the Silver fact rows where it does not match its formula.

    ``filled_count`` is the subset of ``mismatch_count`` where a null was filled with 0, which
    shows the impact of that rule. ``total_gap`` is the sum of the absolute differences.
    """
    lake = Lake(spark, source_dir)
    return union_all(
        run_concurrently(
            spark, lambda fact: _find_mismatches(lake.cleanser(fact)), FACTS
        )
    )
