"""Tests for quarantine payloads, retry deduplication and replay of rejected records."""

from feedgate.operators.quarantine import QUARANTINE_SCHEMA, flag_retry_copies
from feedgate.plans.replay import replay_quarantine
from feedgate.runtime import holding
from feedgate.sources.warehouse import QUARANTINE
from tests.site import CONTRACTS, CUTOFF, INSERTED
from tests.support import to_multiset, make_df

BATCH = "2020060100"


def test_payload_has_raw_values_for_invalid_rows_and_cast_values_for_duplicates(site):
    site.deliver(INSERTED, BATCH, "A,7", "A,+007,1e10", "A,+007,wide,x")
    site.deliver(
        INSERTED, BATCH, "A,1,2", name="b.CSV", header="Track,Mile_Post,Mile Post"
    )
    site.ingestion().run([INSERTED], CUTOFF)
    assert dict(site.rejects("left(failed_reason, 9)", "payload").collect()) == {
        "Duplicate": {"track": "A", "post": "7", "width": "1.0E10", "note": None},
        "CSV templ": {"track": "A", "post": "+007", "width": "wide", "note": "x"},
        "Mismatch ": {"track": "A", "Mile_Post": "1", "Mile_Post 2": "2"},
    }


def test_flags_only_identical_rejects_from_later_loads_as_retry_copies(
    spark, either_join
):
    rows = [
        (1, ["a", "b"], ["1", None], False),
        (1, ["a", "b"], ["1", None], False),
        (2, ["b", "a"], [None, "1"], True),
        (None, ["a", "b"], ["1", None], False),
        (2, ["a"], ["1"], False),
        (2, ["a", "b"], ["1", ""], False),
    ]
    header = "'file' AS source_file_location, ingestion_time, string(NULL) AS failed_reason, 'feed' AS table_name"
    input_df = make_df(
        spark,
        rows,
        "ingestion_time BIGINT, names ARRAY<STRING>, cells ARRAY<STRING>, is_copy BOOLEAN",
    )
    rejects_df = input_df.selectExpr(
        f"struct({header}) AS ingestion_header",
        "map_from_arrays(names, cells) AS payload",
        "'202006' AS process_month",
        "is_copy",
    )
    with holding() as hold:
        flagged_df = flag_retry_copies(rejects_df, hold).select(
            "is_copy", "is_retry_copy"
        )
        assert to_multiset(flagged_df) == {(False, False): 5, (True, True): 1}


def test_replay_inserts_recovered_rows_with_new_keys_once(site):
    site.deliver(
        INSERTED,
        BATCH,
        "A,1,,stored",
        "A, 1,,known",
        "A, 2 ,,mended",
        "A,2 ,,mended",
        "A,x,,hopeless",
    )
    site.ingestion().run([INSERTED], CUTOFF)
    quarantine_df = site.warehouse.read(QUARANTINE, QUARANTINE_SCHEMA)

    recovered_df = replay_quarantine(
        site.warehouse, quarantine_df, CONTRACTS[INSERTED], loaded_at=9
    )
    source_file = f"{INSERTED}/process_date={BATCH}/a.CSV"
    assert to_multiset(
        recovered_df.select("ingestion_header.*", "post", "candidates")
    ) == to_multiset([(source_file, 9, 2, 2)])
    assert replay_quarantine(
        site.warehouse, quarantine_df, CONTRACTS[INSERTED], loaded_at=10
    ).isEmpty()
    assert to_multiset(site.table(INSERTED).select("post", "note")) == to_multiset(
        [(1, "stored"), (2, "mended")]
    )
