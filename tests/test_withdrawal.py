"""Rolling back a loaded batch."""

import pytest

from feedgate import ContractError, Contracts
from feedgate.plans.compaction import compact
from feedgate.plans.withdrawal import withdraw
from tests.site import COLUMNS, CONTRACTS, CUTOFF, UPSERTED
from tests.support import to_multiset

GOOD, WRONG = "2020060100", "2020060200"


def test_rollback_removes_only_target_feed_batch_and_allows_reload(site):
    contracts = Contracts({"name": feed, "cols": COLUMNS} for feed in ("one", "other"))
    site.deliver("one", GOOD, "A,1", "A,x")
    site.deliver("one", WRONG, "A,2", "A,y")
    site.deliver("other", WRONG, "A,3", "A,z")
    site.ingestion(contracts).run(["one", "other"], CUTOFF)
    compact(site.warehouse, "one")

    withdraw(site.warehouse, contracts["one"], WRONG, withdrawn_at=9)
    assert to_multiset(site.table("one", contracts).select("post")) == to_multiset(
        [(1,)]
    )
    assert to_multiset(site.table("other", contracts).select("post")) == to_multiset(
        [(3,)]
    )
    assert to_multiset(site.rejects("payload.post")) == to_multiset([("x",), ("z",)])

    site.deliver("one", WRONG, "A,2")
    assert [
        report.inserted_rows
        for report in site.ingestion(contracts).run(["one"], CUTOFF)
    ] == [1]


def test_upsert_cannot_be_rolled_back(site):
    with pytest.raises(ContractError, match="cannot be withdrawn"):
        withdraw(site.warehouse, CONTRACTS[UPSERTED], WRONG, withdrawn_at=9)
