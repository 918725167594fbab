"""End-to-end tests for the command-line interface."""

import json

import pytest

from feedgate.cli import main
from tests.site import CONTRACTS, CUTOFF, INSERTED, KEYLESS
from tests.support import to_multiset

BATCH = "2020060100"


@pytest.fixture
def contract_file(tmp_path):
    path = tmp_path / "contract.json"
    path.write_text(CONTRACTS.to_json())
    return str(path)


def read_json_output(capsys, *fields):
    return [
        tuple(json.loads(line)[field] for field in fields)
        for line in capsys.readouterr().out.splitlines()
    ]


def test_ingest_and_table_maintenance_commands(site, contract_file, capsys):
    site.deliver(INSERTED, BATCH, "A,1", "A, 2")
    assert (
        main(
            [
                "ingest",
                contract_file,
                CUTOFF,
                site.landing.root,
                site.warehouse.root,
                INSERTED,
            ]
        )
        == 0
    )
    assert read_json_output(
        capsys, "process_date", "invalid_rows", "inserted_rows"
    ) == [(BATCH, 1, 1)]

    assert main(["rejects", site.warehouse.root]) == 0
    assert read_json_output(capsys, "rule_name", "header_name", "rejected_rows") == [
        ("type_mismatch", "Post", 1)
    ]

    assert (
        main(
            ["export", contract_file, site.warehouse.root, str(site.folder / "export")]
        )
        == 0
    )
    assert read_json_output(capsys, "feed", "count") == [(INSERTED, 1)]

    assert main(["replay", contract_file, site.warehouse.root, KEYLESS]) == 1
    assert main(["replay", contract_file, site.warehouse.root, INSERTED]) == 0
    assert read_json_output(capsys, "recovered_rows") == [(1,)]

    assert main(["compact", site.warehouse.root, INSERTED]) == 0
    assert len(list(site.warehouse.table(INSERTED).data_files())) == 1
    assert to_multiset(site.table(INSERTED).select("post")) == to_multiset([(1,), (2,)])

    assert main(["retired", site.warehouse.root, "--days", "0"]) == 0
    assert capsys.readouterr().out.count("/_retired/") == 1

    assert (
        main(
            [
                "migrate",
                contract_file,
                contract_file,
                site.warehouse.root,
                INSERTED,
                "post",
            ]
        )
        == 0
    )
    assert site.table(INSERTED).count() == 2

    assert main(["withdraw", contract_file, site.warehouse.root, INSERTED, BATCH]) == 0
    assert site.table(INSERTED).isEmpty()


@pytest.mark.parametrize("flags", [[], ["--keep-going"]], ids=str)
def test_failed_batch_exits_nonzero_and_can_be_released(site, contract_file, flags):
    site.deliver("unknown", BATCH, "A,1")
    assert (
        main(
            [
                "ingest",
                contract_file,
                CUTOFF,
                site.landing.root,
                site.warehouse.root,
                "unknown",
                *flags,
            ]
        )
        == 1
    )
    assert site.landing.due_batches("unknown", CUTOFF) == []
    assert main(["release", site.landing.root, "unknown", CUTOFF]) == 0
    assert site.landing.due_batches("unknown", CUTOFF) == [BATCH]


def test_status_shows_complete_and_incomplete_batches(site, capsys):
    site.deliver("a feed", "1", "A,1")
    site.deliver("a feed", "1", "A,1", name="b.csv")
    (site.batch_folder("a feed", "1") / "_ERROR").touch()
    (site.batch_folder("a feed", "2") / "_ERROR").touch()
    (site.batch_folder("a feed", "3") / "a.CSV").write_text("Track")
    (site.batch_folder("a feed", "3") / "_empty: yet.CSV").touch()
    assert main(["status", site.landing.root]) == 0
    assert read_json_output(
        capsys, "feed", "process_date", "batch_state", "csv_files", "ignored_files"
    ) == [
        ("a feed", "1", "delivered", 1, 1),
        ("a feed", "2", "failed", 0, 0),
        ("a feed", "3", "incomplete", 2, 0),
    ]


def test_lint_fails_on_invalid_contract(spark, contract_file, capsys):
    assert main(["lint", contract_file]) == 1
    assert read_json_output(capsys, "feed", "fault") == [(KEYLESS, "no_key")]


def test_names_option_accepts_key_value_overrides(site, contract_file):
    site.deliver(INSERTED, BATCH, "A,x")
    root_dirs = site.landing.root, site.warehouse.root
    assert (
        main(
            [
                "ingest",
                contract_file,
                CUTOFF,
                *root_dirs,
                INSERTED,
                "--names",
                "quarantine=failed",
            ]
        )
        == 0
    )
    assert (site.folder / "warehouse" / "failed").is_dir()
