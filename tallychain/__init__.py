"""PySpark reports, audits and streaming jobs for raw blockchain ledger exports."""

from tallychain.sources.ledger import Ledger

__all__ = ["Ledger"]
