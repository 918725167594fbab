"""Compare each built-in query that has an exact result with its DuckDB reference SQL."""

import importlib
import pkgutil
from pathlib import Path

import pytest

from feedgate import queries
from feedgate.queries import loads, streams, streams_sql
from feedgate.sources.snapshot import COMPLIANCE, Snapshot
from tests.support import assert_matches_sql, to_multiset, connect_duckdb

CSV_FILE_QUERIES = (
    "csv_read_records",
    "ingest_all_feeds",
    "ingest_shared_quarantine",
    "ingest_test_feed_csv",
    "ingest_track_compliance_csv",
    "stream_csv_landing",
)


def collect_query_sql_pairs() -> list:
    """Pair each query function ``name`` with the constant ``NAME`` in the corresponding ``_sql`` module."""
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    cases = []
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        module = importlib.import_module(f"{queries.__name__}.{name}")
        statements = vars(importlib.import_module(f"{queries.__name__}.{name}_sql"))
        cases += [
            pytest.param(query, statements[query_name.upper()], id=query_name)
            for query_name, query in vars(module).items()
            if callable(query) and query_name.upper() in statements
        ]
    return cases


@pytest.mark.parametrize(("query", "statement"), collect_query_sql_pairs())
def test_query_matches_reference_sql(spark, snapshot_dir, query, statement):
    assert_matches_sql(query(spark, snapshot_dir), statement, snapshot_dir)


@pytest.fixture(scope="module")
def awkward_snapshot_dir(snapshot_dir, tmp_path_factory):
    """Create a copy of the snapshot with CSV file names that Spark would normally skip or fail to read."""
    output_dir = tmp_path_factory.mktemp("awkward")
    for table_path in Path(snapshot_dir).glob("*.parquet"):
        if table_path.stem != "csv_lines":
            (output_dir / table_path.name).symlink_to(table_path)
    prefix_expr = (
        "['_', '.', '10:30 ', '%escaped%'][(hash(process_date) % 4 + 1)::INTEGER]"
    )
    with connect_duckdb(snapshot_dir) as connection:
        renamed = connection.sql(
            f"SELECT * REPLACE ({prefix_expr} || file_name AS file_name) FROM csv_lines"
        )
        renamed.write_parquet(str(output_dir / "csv_lines.parquet"))
    return str(output_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [case for case in collect_query_sql_pairs() if case.id in CSV_FILE_QUERIES],
)
def test_reads_files_with_special_names_and_preserves_names(
    spark, awkward_snapshot_dir, query, statement
):
    assert_matches_sql(
        query(spark, awkward_snapshot_dir), statement, awkward_snapshot_dir
    )


def test_load_stops_at_same_batch_regardless_of_file_names(
    spark, snapshot_dir, awkward_snapshot_dir
):
    baseline_df, renamed_df = (
        loads.ingest_stop_on_error(spark, path)
        for path in (snapshot_dir, awkward_snapshot_dir)
    )
    assert to_multiset(renamed_df.drop("error_text")) == to_multiset(
        baseline_df.drop("error_text")
    )


def test_file_stream_inserts_one_complete_valid_record_per_key(
    spark, awkward_snapshot_dir
):
    result_df = streams.stream_csv_into_table(spark, awkward_snapshot_dir)
    key_columns = Snapshot(spark, awkward_snapshot_dir).contracts[COMPLIANCE].key
    with connect_duckdb(awkward_snapshot_dir) as connection:
        candidates = connection.sql(streams_sql.COMPLIANCE_CANDIDATES)
        assert result_df.columns == candidates.columns
        assert to_multiset(result_df) <= to_multiset(candidates.fetchall())
        assert to_multiset(result_df.select(key_columns)) == to_multiset(
            candidates.select(", ".join(key_columns)).distinct().fetchall()
        )
