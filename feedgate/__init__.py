"""Contract-driven ingestion of CSV batches into validated, month-partitioned tables on Spark."""

from feedgate.contracts import ColumnSpec, ContractError, Contracts, FeedContract
from feedgate.plans.ingest import BatchFailed, Ingestion, ingest
from feedgate.plans.load import LoadOptions, SchemaDrift
from feedgate.sources.files import Files
from feedgate.sources.landing import Landing
from feedgate.sources.ledger import BatchReport
from feedgate.sources.tables import StoredNames
from feedgate.sources.warehouse import ConcurrentWrite, Warehouse

__all__ = [
    "BatchFailed",
    "BatchReport",
    "ColumnSpec",
    "ConcurrentWrite",
    "ContractError",
    "Contracts",
    "FeedContract",
    "Files",
    "Ingestion",
    "Landing",
    "LoadOptions",
    "SchemaDrift",
    "StoredNames",
    "Warehouse",
    "ingest",
]
