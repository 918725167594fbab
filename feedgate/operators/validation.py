"""Validate records against their contract and cast them to the declared types.

*Records* have ``row_id``, ``process_date``, ``file_name`` and one string column per target name.

*Checked rows* are the common input format for loads, regardless of source:

=================  ================================================================================
``row_id``         unique row identifier
``position``       sort key for the delivery order within a batch
``process_date``   the batch key
``source_file``    ``FEED/process_date=KEY/FILE_NAME``
``failed_reason``  the first validation failure; empty for a valid row
``cells``          the raw strings as one array, so a wide row is cached and shuffled as one value
``cell_names``     null if ``cells`` is in declared order; the cell names if the header is invalid
=================  ================================================================================
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import lineage, sql
from feedgate.functions.row_rules import RowRules

IS_VALID = "failed_reason = ''"


def typed_column(contract: FeedContract, column: str) -> str:
    """Return a select expression for ``column`` of a valid record, cast if the contract declares it."""
    quoted_name = sql.name(column)
    value_expr = (
        contract[column].type.value(quoted_name)
        if column in contract.targets
        else quoted_name
    )
    # Each redundant alias of a validated column doubles the constraints that the optimizer tracks.
    return (
        quoted_name if value_expr == quoted_name else f"{value_expr} AS {quoted_name}"
    )


def typed_cells(contract: FeedContract) -> dict[str, str]:
    """Map each target name to the SQL expression that casts its cell in a valid checked row."""
    return {
        column.target: column.type.value(f"get(cells, {index})")
        for index, column in enumerate(contract.columns)
    }


def valid_rows(records: DataFrame, contract: FeedContract, *columns: str) -> DataFrame:
    """Select ``columns`` from the valid records, casting contract columns to their declared types."""
    valid_df = records.where(RowRules(contract).is_valid)
    return valid_df.selectExpr(*(typed_column(contract, column) for column in columns))


def check_records(records: DataFrame, contract: FeedContract) -> DataFrame:
    """Convert records to checked rows. Persist the result before splitting it, or each branch reruns validation."""
    return records.selectExpr(
        "row_id",
        "row_id AS position",
        "process_date",
        f"{lineage.source_file(sql.literal(contract.feed))} AS source_file",
        f"{RowRules(contract).first_reason} AS failed_reason",
        f"{sql.array(map(sql.name, contract.targets))} AS cells",
        "CAST(NULL AS ARRAY<STRING>) AS cell_names",
    )


def to_table_rows(
    valid_df: DataFrame,
    contract: FeedContract,
    loaded_at: int,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert valid checked rows to the table schema: ingestion header, typed columns, ``carry`` columns and month."""
    return valid_df.selectExpr(
        f"{lineage.header(loaded_at)} AS ingestion_header",
        *(
            f"{value_expr} AS {sql.name(target)}"
            for target, value_expr in typed_cells(contract).items()
        ),
        *carry,
        f"{lineage.MONTH} AS process_month",
    )


def failing_cells(records: DataFrame, contract: FeedContract) -> DataFrame:
    """Return one row per failing cell, numbered within its record. Failure 1 is the one a load reports."""
    validated_df = records.selectExpr(
        "row_id", f"{RowRules(contract).failures} AS failures"
    )
    # Unlike a plain explode, an outer explode adds no inferred filter that would evaluate the array a second time.
    failures_df = validated_df.selectExpr(
        "row_id", "posexplode_outer(failures) AS (place, found)"
    )
    return failures_df.where("place IS NOT NULL").selectExpr(
        "row_id",
        f"{sql.text_array(contract.targets)}[found.index] AS column_name",
        "place + 1 AS failure_no",
        "IF(found.cell IS NULL, 'null_key', 'type_mismatch') AS failure",
        "found.cell AS cell_text",
    )


def change_impact(
    records: DataFrame, current_contract: FeedContract, proposed_contract: FeedContract
) -> DataFrame:
    """Count the failures per column that a contract change would cause among currently valid records.

    ``failing_cells`` counts every cell that would fail; ``rejected_rows`` counts only the first failure in each row.
    """
    failures_df = failing_cells(
        records.where(RowRules(current_contract).is_valid), proposed_contract
    )
    return failures_df.groupBy("column_name").agg(
        F.count("*").alias("failing_cells"),
        F.count_if(F.col("failure_no") == 1).alias("rejected_rows"),
    )
