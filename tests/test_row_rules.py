"""Tests for row-level contract validation through the DataFrame and SQL APIs."""

import random
from itertools import cycle, islice

import pytest

from feedgate import ColumnSpec, Contracts, FeedContract
from feedgate.functions.registry import register_functions, register_validator
from feedgate.functions.row_rules import RowRules
from feedgate.operators.validation import failing_cells
from tests.site import CONTRACTS, INSERTED, records
from tests.support import to_multiset, evaluate, make_df

MISMATCH = "CSV template failure:Data type mismatch for"


def test_failure_reason_comes_from_first_invalid_column(spark):
    expected = {
        ("A", "1", None, None): "",
        ("", "+1", "NaN", ""): "",
        (None, "x", "y", None): "PK is null : Track",
        ("A", None, "y", None): "PK is null : Post",
        ("A", " 1", "y", None): f"{MISMATCH} Post expected int got  1",
        ("A", "1", "", None): f"{MISMATCH} Width expected double got ",
        ("A", "1\n2", None, None): f"{MISMATCH} Post expected int got 1\n2",
    }
    contract = CONTRACTS[INSERTED]
    records_df = records(spark, [("2020060100", *cells) for cells in expected])
    result_df = records_df.selectExpr(
        *contract.targets, RowRules(contract).first_reason
    )
    assert to_multiset(result_df) == to_multiset(
        (*cells, reason) for cells, reason in expected.items()
    )


@pytest.mark.parametrize(
    ("declared_type", "declared_format", "reason"),
    [
        ("date", "yyyy-MM-dd", f"{MISMATCH} H expected date yyyy-MM-dd got x"),
        ("decimal", "13,0", f"{MISMATCH} H expected decimal got x"),
        ("decimal", None, "format is not set in the schema for H"),
        ("timestamp", "", "format is not set in the schema for H"),
        (
            "float",
            None,
            "CSV template failure:datatype Some((float,)) not found for : H in the schema provided",
        ),
    ],
)
def test_type_and_format_errors_apply_only_to_non_null_values(
    spark, declared_type, declared_format, reason
):
    contract = FeedContract(
        "feed", (ColumnSpec("H", "cell", declared_type, declared_format),)
    )
    assert evaluate(spark, RowRules(contract).first_reason, ["x", None]) == {
        "x": reason,
        None: "",
    }


def test_column_names_are_escaped_in_generated_sql(spark):
    header = "It's \\ ${x} {cell} %"
    target = "a `b`.c"
    contract = FeedContract("feed", (ColumnSpec(header, target, "int", is_key=True),))
    input_df = make_df(spark, [(None,)], "cell STRING").toDF(target)
    assert (
        input_df.selectExpr(RowRules(contract).first_reason).first()[0]
        == f"PK is null : {header}"
    )


def test_grouped_validation_matches_per_cell_validation(spark):
    valid_values = {
        ("int", None): "12",
        ("double", None): "1.5",
        ("boolean", None): "true",
        ("decimal", "3,1"): "99.9",
        ("date", "yyyy-MM-dd"): "2021-02-28",
        ("timestamp", "HH:mm ZZZ"): "12:00 -0500",
    }
    edge_cases = [
        None,
        "",
        "\n",
        "1\n1.5",
        "99.99",
        "2147483648",
        "1d",
        "2021-02-29",
        "12:00 EST",
        "12:00 GMT+",
        "TRUE",
    ]
    declarations = list(islice(cycle(valid_values), 40))
    columns = [
        ColumnSpec(f"C{n}", f"c{n}", *declaration, is_key=n % 7 == 0, strict=n >= 20)
        for n, declaration in enumerate(declarations)
    ]
    rng = random.Random(0)
    rows = [
        (
            row_id,
            *(
                (
                    rng.choice(edge_cases)
                    if rng.random() < 0.04
                    else valid_values[declaration]
                )
                for declaration in declarations
            ),
        )
        for row_id in range(1000)
    ]
    input_df = make_df(
        spark,
        rows,
        "row_id BIGINT, " + ", ".join(f"{column.target} STRING" for column in columns),
    )
    failure_exprs = (
        f"IF({c.target} IS NULL, {c.is_key}, NOT {c.type.fits(c.target)})"
        for c in columns
    )
    expected = [
        (row_id, column.target)
        for row_id, *failure_flags in input_df.selectExpr(
            "row_id", *failure_exprs
        ).collect()
        for column, has_failed in zip(columns, failure_flags)
        if has_failed
    ]
    result_df = failing_cells(
        input_df.repartition(1), FeedContract("feed", tuple(columns))
    )
    assert len(expected) > 500
    assert to_multiset(result_df.select("row_id", "column_name")) == to_multiset(
        expected
    )


def test_detects_invalid_cell_after_long_numbers_without_catastrophic_backtracking(
    spark,
):
    columns = tuple(ColumnSpec(f"C{n}", f"c{n}", "double") for n in range(16))
    rules = RowRules(
        FeedContract("feed", columns),
        ["cell"] + [f"concat(cell, '{n}')" for n in [*range(14), "x"]],
    )
    assert list(evaluate(spark, f"{rules.failures}.index", ["1" * 5000]).values()) == [
        [15]
    ]


def test_registered_functions_are_callable_from_sql(spark):
    register_validator(spark, CONTRACTS[INSERTED])
    register_functions(spark, usual_patterns=["mm:ss"])
    result_df = spark.sql("""
        SELECT validate_inserted(array('A', '1', NULL, NULL)), validate_inserted(array('A', NULL, NULL, NULL)),
            validate_inserted(array('A', '1')), read_boolean('TRUE'), read_boolean('yes'),
            unix_millis(read_time('75:10', 'mm:ss')), read_time('', 'yyyy-MM-dd')""")
    assert result_df.first() == (
        "",
        "PK is null : Post",
        "Mismatch in the count of cols",
        True,
        None,
        4_510_000,
        None,
    )


def test_json_contract_validation_matches_precompiled_rules(spark):
    valid_values = {
        ("string", None): "a",
        ("int", None): "12",
        ("long", None): "12345678901",
        ("double", None): "1.5",
        ("boolean", None): "true",
        ("decimal", "3,1"): "99.9",
        ("date", "yyyyMMdd"): "20210228",
        ("timestamp", "d MMM h a z"): "1 May 9 pm EST",
        ("date", None): None,
        ("float", None): None,
    }
    columns = tuple(
        ColumnSpec(f"C {n}", f"c{n}", *declaration, is_key=n < 2)
        for n, declaration in enumerate(valid_values)
    )
    contract = FeedContract("feed", columns)
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        " 1",
        "1d",
        "TRUE",
        "202102",
        "1 May 9 pm CET",
        *valid_values.values(),
    ]
    rows = [
        [
            rng.choice(edge_cases) if rng.random() < 0.1 else cell
            for cell in valid_values.values()
        ]
        for _ in range(600)
    ]
    map_args = ", ".join(f"'{column.header}', {column.target}" for column in columns)
    register_functions(spark)
    reasons_df = spark.sql(
        f"""SELECT *, validate_row(map({map_args}), 'feed', :text) AS usual,
            validate_row(map({map_args}), 'feed', :text, wide_zones => true) AS wide FROM {{rows}}""",
        {"text": Contracts([contract.to_entry()]).to_json()},
        rows=make_df(
            spark, rows, ", ".join(f"{column.target} STRING" for column in columns)
        ),
    )
    result_rows = reasons_df.selectExpr(
        "usual",
        "wide",
        RowRules(contract).first_reason,
        RowRules(contract.with_wide_zones()).first_reason,
    ).collect()
    assert [row[:2] for row in result_rows] == [row[2:] for row in result_rows]
    assert any(row.usual != row.wide for row in result_rows)


def test_validate_row_matches_columns_by_name_and_reports_row_level_errors(spark):
    register_functions(spark)
    expected = {
        "map('Note', NULL, 'Width', '1', 'Post', '1', 'Track', 'A'), 'inserted'": "",
        "map('Note', NULL, 'Post', NULL, 'Width', 'x', 'Track', NULL), 'inserted'": "PK is null : Post",
        "map('Track', 'A', 'Post', '1', 'width', '1', 'Note', ''), 'inserted'": (
            "CSV template failure:Col not in schema : width"
        ),
        "map('Track', 'A'), 'inserted'": "Mismatch in the count of cols",
        "map('Track', 'A'), 'Inserted'": "Inserted not found in the schema",
    }
    calls = ", ".join(f"validate_row({arguments}, :text)" for arguments in expected)
    assert spark.sql(f"SELECT {calls}", {"text": CONTRACTS.to_json()}).first() == tuple(
        expected.values()
    )
