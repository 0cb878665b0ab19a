"""Column names and business settings shared across the library."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from duecast.functions.dates import moment

LABEL_COL = "is_late_delivery"
PURCHASE_TS_COL = "order_purchase_timestamp"
APPROVAL_TS_COL = "order_approved_at"
SHIPPED_TS_COL = "order_delivered_carrier_date"
DELIVERED_TS_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

SPLITS = ("train", "val", "backtest", "live")
HELD_OUT_SPLITS = SPLITS[1:]
SEED = 42


@dataclass(frozen=True)
class SplitCalendar:
    """Consecutive splits by purchase time, so models are always evaluated on later orders.

    Each split is a ``(first_day, last_day)`` pair. It ends at 00:00 on the last day (inclusive), so the
    rest of that day belongs to no split unless ``whole_days`` is set.

    Orders purchased on or after ``censored_from`` are right-censored: slow deliveries were still in transit
    at export time, which biases the late rate downward.
    """

    train: tuple[datetime, datetime] = (datetime(2016, 9, 15), datetime(2018, 1, 31))
    val: tuple[datetime, datetime] = (datetime(2018, 2, 1), datetime(2018, 3, 31))
    backtest: tuple[datetime, datetime] = (datetime(2018, 4, 1), datetime(2018, 5, 31))
    live: tuple[datetime, datetime] = (datetime(2018, 6, 1), datetime(2018, 8, 29))
    censored_from: datetime = datetime(2018, 8, 1)
    whole_days: bool = False

    def until_end_of(self, split: str) -> Column:
        """Return a predicate for orders purchased no later than the end of ``split``."""
        _, last_day = getattr(self, split)
        if self.whole_days:
            return col(PURCHASE_TS_COL) < moment(last_day + timedelta(days=1))
        return col(PURCHASE_TS_COL) <= moment(last_day)

    def within(self, split: str) -> Column:
        """Return a predicate for orders that belong to ``split``."""
        first_day, _ = getattr(self, split)
        return (col(PURCHASE_TS_COL) >= moment(first_day)) & self.until_end_of(split)

    def split_name(self) -> Column:
        """Return the name of the order's split, or null if it falls outside all splits."""
        return coalesce(*(when(self.within(split), split) for split in SPLITS))


@dataclass(frozen=True)
class CostModel:
    """Cost and benefit assumptions for late deliveries and interventions. Uses Decimal for exact multiplication."""

    claim_cost: Decimal = Decimal(45)
    intervention_cost: Decimal = Decimal(8)
    avoidable_share: Decimal = Decimal("0.7")
    planning_recall: Decimal = Decimal("0.72")
    monthly_orders: int = 6000
    monthly_late_share: Decimal = Decimal("0.088")

    @property
    def saving_per_catch(self) -> Decimal:
        """Expected claim cost avoided per true positive (a late order flagged in time)."""
        return self.claim_cost * self.avoidable_share


CALENDAR = SplitCalendar()
DEFAULT_COST_MODEL = CostModel()
