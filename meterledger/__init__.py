"""Metered water billing on Spark: from a raw log of meter readings to monthly bills."""

from meterledger.plans.billing import run_and_report, run_billing
from meterledger.plans.export import export_totals
from meterledger.plans.ledger import Ledger
from meterledger.plans.repair import apply_corrections, rebuild_hours
from meterledger.session import open_session
from meterledger.sources.usage_log import JsonLog, ParquetLog
from meterledger.streaming.billing import stream_billing
from meterledger.windows import HourRange

__all__ = [
    "HourRange",
    "JsonLog",
    "Ledger",
    "ParquetLog",
    "apply_corrections",
    "export_totals",
    "open_session",
    "rebuild_hours",
    "run_and_report",
    "run_billing",
    "stream_billing",
]
