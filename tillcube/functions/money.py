"""Money and loyalty arithmetic, exact in decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcube.rules import RULES


def amount(col: Column) -> Column:
    """Cast to the wide money type used for sums and products."""
    return col.cast("decimal(18,2)")


def money(col: Column) -> Column:
    return col.cast("decimal(12,2)")


def cost_of(revenue: Column, ratio: str = RULES.cost_ratio) -> Column:
    """Cost of goods: revenue times the cost ratio, rounded half up to cents."""
    return F.round(revenue * F.lit(ratio).cast("decimal(4,3)"), 2).cast("decimal(18,2)")


def points_earned(total: Column, peso_per_point: int = RULES.peso_per_point) -> Column:
    """One point per whole ``peso_per_point`` of a net total."""
    return F.floor(total / F.lit(peso_per_point)).cast("bigint")


def redeemable_pesos(points: Column, rules=RULES) -> Column:
    """Pesos a balance can redeem: whole blocks of points times the block value."""
    return (F.floor(points / F.lit(rules.points_per_block)) * F.lit(rules.pesos_per_block)).cast("bigint")


def redemption(points: Column, subtotal: Column, redeem: Column, rules=RULES) -> tuple[Column, Column]:
    """(discount, points_used) of one order against a point balance.

    Redemption is all whole blocks of the balance, capped by the subtotal; a
    capped discount costs whole blocks rounded down.
    """
    eligible = redeem & (points >= F.lit(rules.points_per_block))
    discount = F.when(eligible, F.least(amount(redeemable_pesos(points, rules)), amount(subtotal)))
    discount = F.coalesce(discount, F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)")
    used = (F.floor(discount / F.lit(rules.pesos_per_block)) * F.lit(rules.points_per_block)).cast("bigint")
    return discount, used


def format_money(col: Column, prefix: str = "") -> Column:
    """'1,234.50': rounded half up to cents, comma thousands separators."""
    text = F.format_number(F.round(col, 2), 2)
    return F.concat(F.lit(prefix), text) if prefix else text
