"""Business constants of the point-of-sale system, in one place.

Every operator takes these as keyword defaults so a caller can change a rule
without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Cost of goods is 60% of the sale price.
    cost_ratio: str = "0.6"
    # Largest quantity allowed on one order line.
    max_qty: int = 20
    # One loyalty point per whole 10 pesos of an order's net total.
    peso_per_point: int = 10
    # Points redeem in blocks of 100, each worth 10 pesos.
    points_per_block: int = 100
    pesos_per_block: int = 10
    # Loyalty tiers by current point balance.
    vip_points: int = 500
    regular_points: int = 100


RULES = Rules()

# Payment methods the warehouse knows, in key order (key = position, from 1).
PAYMENT_METHODS = ("Cash", "GCash", "Card")

# Name given to a walk-in customer who leaves no name.
WALK_IN_NAME = "Walk-in Customer"
# Contact stored for customers registered at the counter.
NO_CONTACT = "N/A"
# Type stored for every customer dimension row.
CUSTOMER_TYPE = "walk-in"

# Characters stripped from both ends of typed-in text: space, tab, line feed,
# carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"
