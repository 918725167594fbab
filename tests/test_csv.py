"""Tests for CSV reading: cell parsing, header normalization and per-file headers."""

import csv
import io
import random

from feedgate.functions import csv_text
from feedgate.operators.csv_audit import find_malformed_records
from feedgate.operators.csv_records import file_headers
from feedgate.operators.dedup import first_row_ids
from feedgate.operators.keys import RowKey
from feedgate.runtime import holding
from feedgate.sources.deliveries import CsvDeliverySource, extract_headers
from tests.site import CONTRACTS, HEADER, INSERTED
from tests.support import to_multiset, evaluate, make_df, physical_plan, settings

BATCH = "2020060100"


def make_lines_df(spark, *lines):
    rows = [
        ("f/process_date=1/a.CSV", line_no, text) for line_no, text in enumerate(lines)
    ]
    return make_df(spark, rows, "source_file STRING, line_no BIGINT, line_text STRING")


def read_batch(site):
    """Return the failure reason and cells of each record, in input order."""
    with holding() as persist:
        validated_df = CsvDeliverySource(site.landing).checked_rows(
            CONTRACTS[INSERTED], [BATCH], persist
        )
        return [
            (row.failed_reason, row.cells)
            for row in validated_df.orderBy("position").collect()
        ]


def test_cells_round_trip_through_csv_writer(spark):
    rng, expected = random.Random(0), {}
    for _ in range(500):
        cells = [
            "".join(rng.choices('a ,"\\é\t$', k=rng.randint(0, 5)))
            for _ in range(rng.randint(1, 6))
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            lineterminator="",
        ).writerow(cells)
        expected[buffer.getvalue()] = [cell or None for cell in cells]
    assert evaluate(spark, csv_text.cells("cell"), expected) == expected


def test_opening_quote_is_recognized_only_at_start_of_cell(spark):
    expected = {
        '5" gap,b': ['5" gap', "b"],
        'a, "b,c"': ["a", ' "b', 'c"'],
        'a,"open, to the end': ["a", "open, to the end"],
        'a,"': ["a", None],
        '"""",""': ['"', None],
    }
    assert evaluate(spark, csv_text.cells("cell"), expected) == expected


def test_long_cell_is_not_truncated(spark):
    line = 'a,"' + 'say ""x"", ' * 50_000 + '",b'
    assert evaluate(spark, csv_text.cells("cell"), [line])[line] == [
        "a",
        'say "x", ' * 50_000,
        "b",
    ]


def test_header_names_are_normalized(spark):
    header = file_headers(
        make_lines_df(spark, " \t", '\tPost No. ,,com,"Com", ,Été,éTÉ', "1", "", "2")
    ).first()
    assert header.header_names == [
        "Post No_",
        "_c1",
        "com2",
        "Com3",
        "_c4",
        "Été5",
        "éTÉ6",
    ]
    assert header.record_count == 2


def test_finds_malformed_records(spark):
    lines_df = make_lines_df(spark, "a,b", "1,2", "1", "1,2,", '1,"2', '"1,2",3', "")
    malformed_df = find_malformed_records(lines_df).select(
        "line_no", "problem", "record_cells"
    )
    assert to_multiset(malformed_df) == to_multiset(
        [(2, "short", 1), (3, "long", 3), (4, "open_quote", 2)]
    )


def test_each_file_is_parsed_with_its_own_header(site):
    site.deliver(INSERTED, BATCH, "A,1,2.5,x,dropped", "B,2", name="a.CSV")
    site.deliver(
        INSERTED,
        BATCH,
        "y,3.5,3,C",
        "y,wide,,",
        name="b.CSV",
        header=' Note ,"Width",Post,Track',
    )
    site.deliver(
        INSERTED,
        BATCH,
        "D,4,1,z",
        "D,,1,z",
        name="c.CSV",
        header="Track,Post,Gauge,Note",
    )
    site.deliver(INSERTED, BATCH, "E,5", name="d.CSV", header="Track,Post")
    site.deliver(INSERTED, BATCH, "F,6", name="e.csv")
    assert read_batch(site) == [
        ("", ["A", "1", "2.5", "x"]),
        ("", ["B", "2", None, None]),
        ("", ["C", "3", "3.5", "y"]),
        (
            "CSV template failure:Data type mismatch for Width expected double got wide",
            [None, None, "wide", "y"],
        ),
        ("CSV template failure:Col not in schema : Gauge", ["D", "4", "1", "z"]),
        ("PK is null : Post", ["D", None, "1", "z"]),
        ("Mismatch in the count of cols", ["E", "5"]),
    ]


def test_strips_bom_and_crlf_line_endings(site):
    (site.batch_folder(INSERTED, BATCH) / "a.CSV").write_bytes(
        f"{HEADER}\r\nA,1,2,é\r\n".encode("utf-8-sig")
    )
    assert read_batch(site) == [("", ["A", "1", "2", "é"])]


def test_file_split_across_partitions_preserves_header_and_order(
    spark, site, either_join
):
    posts = [str(post) for post in range(400)]
    site.deliver(
        INSERTED,
        BATCH,
        *(f"{post},A" for post in posts),
        header=" \n" * 400 + "Post,Track,Width,Note",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert read_batch(site) == [("", ["A", post, None, None]) for post in posts]


def test_ingestion_persists_input_once_and_avoids_sort_aggregates(site):
    site.deliver(INSERTED, BATCH, "A,1")
    source = CsvDeliverySource(site.landing)
    key = RowKey(CONTRACTS[INSERTED])
    persisted_dfs = []
    validated_df = source.checked_rows(
        CONTRACTS[INSERTED], [BATCH], lambda df: persisted_dfs.append(df) or df
    )
    assert persisted_dfs == [validated_df]
    for aggregated_df in extract_headers(
        source.lines(INSERTED, [BATCH])
    ), first_row_ids(key.of_checked(validated_df), key.names):
        assert "SortAggregate" not in physical_plan(aggregated_df)


def test_row_ids_are_stable_when_split_size_changes(spark, site):
    site.deliver(INSERTED, BATCH, *(f"A,{post}" for post in range(200)))
    lines_df = CsvDeliverySource(site.landing).lines(INSERTED, [BATCH])
    before = to_multiset(lines_df.select("row_id", "line_text"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert to_multiset(lines_df.select("row_id", "line_text")) == before


def test_serialized_lines_parse_back_to_cells(spark):
    texts = ["plain", " padded ", "a,b", '5" gap', '"', "#", "two\r\nlines"]
    line_expr = csv_text.line("array(cell, NULL, '', cell)")
    expected = {
        text: [text.replace("\r\n", "  "), None, None, text.replace("\r\n", "  ")]
        for text in texts
    }
    assert evaluate(spark, csv_text.cells(line_expr), texts) == expected
