"""Tests for contract parsing and validation."""

import json

import pytest

from feedgate import ColumnSpec, ContractError, Contracts, Files
from feedgate.operators.contract_audit import LOADABLE_TYPES, find_violations
from feedgate.sources.contract_file import read_contracts, read_entries
from tests.support import to_multiset


def column(name, declared_type="string", **extra_fields):
    return {
        "name": name,
        "hiveName": name.lower(),
        "colType": declared_type,
        **extra_fields,
    }


def test_first_entry_takes_precedence_and_flags_default_to_false():
    first = {"name": "f", "cols": [column("A")]}
    second = {"name": "f", "isOwerwrite": True, "cols": []}
    contract = Contracts([first, second])["f"]
    assert contract.columns == (ColumnSpec("A", "a", "string"),)
    assert not contract.upsert


@pytest.mark.parametrize(
    ("feed", "message"),
    [
        ("F", "F not found in the schema"),
        ("twice", "repeats a target name"),
        ("partial", "lacks the field"),
    ],
)
def test_invalid_entry_fails_only_its_own_feed(feed, message):
    contracts = Contracts(
        [
            {"name": "twice", "cols": [column("A"), column("a")]},
            {"name": "partial", "cols": [{"name": "A"}]},
            {"name": "f", "cols": [column("A", isPK=True)]},
        ]
    )
    assert contracts["f"].key == ["a"]
    with pytest.raises(ContractError, match=message):
        contracts[feed]


def test_invalid_entries_are_reported_before_ingestion():
    columns = {
        "pattern": column("A", "date", format="qq"),
        "taken": column("Process_Month"),
        "fine": column("A"),
    }
    errors = Contracts(
        {"name": feed, "cols": [spec]} for feed, spec in columns.items()
    ).errors()
    assert errors.keys() == {"pattern", "taken"}


def test_finds_all_violations_in_contract_file(spark, tmp_path):
    columns = [
        column("A", "float"),
        column("B", "date"),
        column("C", "decimal", format="13"),
    ]
    columns += [column("A"), column("No."), column("D", "long")]
    entries = [
        {"name": "f", "cols": [column("A", isPK=True)]},
        {"name": "f", "cols": columns},
    ]
    path = tmp_path / "contract.json"
    path.write_text(json.dumps({"tables": entries}, indent=2), encoding="utf-8-sig")

    expected = [
        (0, "shadowed"),
        (0, "no_key"),
        (1, "unknown_type"),
        (2, "missing_format"),
        (3, "bad_format"),
    ]
    expected += [
        (4, "repeated_header"),
        (4, "repeated_target"),
        (5, "unreachable_header"),
    ]
    entries_df = read_entries(spark, str(path))
    assert to_multiset(find_violations(entries_df)) == to_multiset(
        (2, *violation, "f") for violation in [*expected, (6, "unknown_type")]
    )
    assert to_multiset(find_violations(entries_df, LOADABLE_TYPES)) == to_multiset(
        (2, *violation, "f") for violation in expected
    )
    assert read_contracts(Files(spark), str(path))["f"].key == ["a"]
