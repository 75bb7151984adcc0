"""Registry of streaming jobs, keyed by name."""

from spendmart.streaming.base import StreamJob
from spendmart.streaming.change_feeds import OpenOrders, ProductUpsert, ReorderAlerts
from spendmart.streaming.matching import OrderLineMatch
from spendmart.streaming.order_lines import (
    CustomerSegments,
    FactLoad,
    WeeklySupplierSpend,
)

_JOBS = (
    FactLoad,
    WeeklySupplierSpend,
    CustomerSegments,
    OrderLineMatch,
    ProductUpsert,
    ReorderAlerts,
    OpenOrders,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {job.name: job for job in _JOBS}
