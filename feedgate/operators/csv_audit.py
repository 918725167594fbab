"""Audit the structure of source CSV files to detect schema drift before it causes data loss.

``declared_columns`` is the output of ``contract_audit.get_effective_columns``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions import csv_text, lineage
from feedgate.operators.csv_records import file_headers, record_lines, target_name


def _headers_with_contract(
    lines: DataFrame, declared_columns: DataFrame, how: str
) -> DataFrame:
    schemas = declared_columns.groupBy("feed").agg(
        F.expr(
            "sort_array(collect_list(struct(column_no, header_name, target_name))) AS columns"
        )
    )
    schemas = schemas.selectExpr(
        "feed",
        "columns.header_name AS declared_headers",
        "columns.target_name AS targets",
    )
    # Safe to broadcast: the contract is configuration, with one row per feed regardless of data volume.
    return (
        file_headers(lines)
        .selectExpr("*", *lineage.SOURCE_FILE_PARTS)
        .join(F.broadcast(schemas), "feed", how)
    )


def header_mapping(lines: DataFrame, declared_columns: DataFrame) -> DataFrame:
    """Return one row per header cell of each file, with its raw, normalized and target column names."""
    headers = _headers_with_contract(lines, declared_columns, "left")
    return headers.selectExpr(
        "*", "posexplode_outer(header_names) AS (place, header_name)"
    ).selectExpr(
        "feed",
        "process_date",
        "file_name",
        "place + 1 AS column_no",
        "header_cells[place] AS raw_header",
        "header_name",
        "array_contains(declared_headers, header_name) IS TRUE AS declared",
        f"{target_name('header_name', 'declared_headers', 'targets')} AS target_name",
    )


def header_drift(lines: DataFrame, declared_columns: DataFrame) -> DataFrame:
    """Return one row per file comparing its header with the contract. Feeds without a contract are skipped."""
    unknown_headers = (
        "filter(header_names, name -> NOT array_contains(declared_headers, name))"
    )
    return _headers_with_contract(lines, declared_columns, "inner").selectExpr(
        "feed",
        "process_date",
        "file_name",
        f"""CASE
            WHEN size(header_names) != size(declared_headers) THEN 'count_mismatch'
            WHEN size({unknown_headers}) > 0 THEN 'unknown_header'
            WHEN header_names != declared_headers THEN 'reordered'
            ELSE 'as_declared'
        END AS verdict""",
        "array_join(array_except(declared_headers, header_names), '|') AS missing_headers",
        f"array_join({unknown_headers}, '|') AS unknown_headers",
        "record_count",
    )


def find_malformed_records(lines: DataFrame) -> DataFrame:
    """Return records that a load would pad, truncate or partially parse, with ``problem`` and both cell counts."""
    widths = file_headers(lines).selectExpr(
        "source_file", "header_line_no", "size(header_cells) AS header_cells"
    )
    check_expr = f"""named_struct('record_cells', size(cells), 'problem', CASE
        WHEN {csv_text.has_unclosed_quote("element_at(cells, -1)")} THEN 'open_quote'
        WHEN size(cells) < header_cells THEN 'short'
        WHEN size(cells) > header_cells THEN 'long'
    END)"""
    # Bind the cells in a lambda to split the line once; filtering on a projection would re-split it per reference.
    inline_expr = f"inline(transform(array({csv_text.raw_cells('line_text')}), cells -> {check_expr}))"
    return (
        record_lines(lines, widths)
        .selectExpr("*", inline_expr)
        .where("problem IS NOT NULL")
    )
