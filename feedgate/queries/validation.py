"""Row validation queries for the record tables: failure reasons, failing cells, valid/invalid splits and trends."""

from pyspark.sql import DataFrame, SparkSession

from feedgate.contracts import Contracts, FeedContract
from feedgate.functions import sql
from feedgate.functions.registry import register_functions, register_validator
from feedgate.functions.row_rules import RowRules
from feedgate.operators.batches import flag_failure_spikes
from feedgate.operators.validation import change_impact, check_records, failing_cells
from feedgate.plans.load import stage_split
from feedgate.queries.tables import count_rows_by_file
from feedgate.queries.workspace import Workspace
from feedgate.runtime import holding
from feedgate.sources.snapshot import DEFECTS, INSPECTIONS, RECORD_TABLES, Snapshot

_VALIDATION_SUMMARY_SQL = """
SELECT is_valid, reviewed, count(*) AS row_count, min(changed_ms) AS first_ms, max(changed_ms) AS last_ms
FROM (
    SELECT
        validate_exception(array(* EXCEPT (row_id, process_date, file_name))) = '' AS is_valid,
        read_boolean(reviewed) AS reviewed,
        unix_millis(read_time(status_change_time, 'yyyy-MM-dd HH:mm:ss')) AS changed_ms
    FROM {defects}
)
GROUP BY is_valid, reviewed
"""

_DRAFT_CONTRACT_REASONS_SQL = """
SELECT
    row_id,
    validate_row(cells, :feed, :contract) AS failed_reason,
    validate_row(cells, :feed, :draft) AS draft_reason,
    unix_millis(read_time(
        temp_start_date, IF(contains(temp_start_date, '/'), 'yyyy/MM/dd HH:mm:ss', 'yyyy-MM-dd HH:mm:ss')
    )) AS start_ms
FROM {records}
"""


def validate_first_failure(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return each defect row's first failure reason across all 146 columns, or an empty string if it is valid."""
    snapshot = Snapshot(spark, snapshot_dir)
    reason_expr = RowRules(snapshot.contracts[DEFECTS]).first_reason
    return snapshot.records(DEFECTS).selectExpr(
        "row_id", f"{reason_expr} AS failed_reason"
    )


def validate_all_failures(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every failing cell in every feed, so a sender can fix all of a row's errors at once."""
    return Snapshot(spark, snapshot_dir).per_feed(RECORD_TABLES, failing_cells)


def validate_strict_impact(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the valid rows that strict validation would reject per column, to show where it is safe to enable."""

    def compute_strict_impact(
        records_df: DataFrame, contract: FeedContract
    ) -> DataFrame:
        return change_impact(records_df, contract, contract.made_strict())

    return Snapshot(spark, snapshot_dir).per_feed(RECORD_TABLES, compute_strict_impact)


def validate_split(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Write each inspection record to the unmerged table or the unmerged quarantine, and count both per file."""
    workspace = Workspace(spark, snapshot_dir)
    contract = workspace.snapshot.contracts[INSPECTIONS]
    with workspace.warehouse.commit() as commit, holding() as persist:
        checked_df = persist(
            check_records(workspace.snapshot.records_to_hold(INSPECTIONS), contract)
        )
        stage_split(commit, checked_df, contract, workspace.options.loaded_at)
    return count_rows_by_file(workspace.warehouse, [INSPECTIONS], unmerged=True)


def validate_from_sql(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Register the validator and parsers as SQL functions, and use them to summarize the defect feed."""
    snapshot = Snapshot(spark, snapshot_dir)
    contract = snapshot.contracts[DEFECTS]
    register_validator(spark, contract)
    register_functions(
        spark,
        (
            column.declared_format
            for column in contract.declared_as("timestamp", "date")
        ),
    )
    return spark.sql(_VALIDATION_SUMMARY_SQL, defects=snapshot.records(DEFECTS))


def try_draft_contract_in_sql(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Use SQL to validate each inspection record against the current and draft contracts and parse its start time.

    Columns are passed in reverse order to show that they are matched by name.
    """
    snapshot = Snapshot(spark, snapshot_dir)
    contract = snapshot.contracts[INSPECTIONS]
    draft_contract = contract.revised(
        day_age={"declared_type": "double"},
        survey_quality={"is_key": True},
        temp_start_date={"declared_format": "yyyy-MM-dd"},
    )
    map_args = ", ".join(
        f"{sql.literal(col.header)}, {sql.name(col.target)}"
        for col in reversed(contract.columns)
    )
    records_df = snapshot.records(INSPECTIONS).selectExpr(
        "*", f"map({map_args}) AS cells"
    )
    sql_params = {
        "contract": snapshot.contracts.to_json(),
        "draft": Contracts([draft_contract.to_entry()]).to_json(),
    }
    register_functions(spark)
    return spark.sql(
        _DRAFT_CONTRACT_REASONS_SQL,
        {"feed": INSPECTIONS, **sql_params},
        records=records_df,
    )


def batch_failure_spikes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count invalid rows per batch, and flag failure rates more than twice that of the previous five batches."""

    def flag_valid_rows(records_df: DataFrame, contract: FeedContract) -> DataFrame:
        return records_df.selectExpr(
            "process_date", f"{RowRules(contract).is_valid} AS is_valid"
        )

    return flag_failure_spikes(
        Snapshot(spark, snapshot_dir).per_feed(RECORD_TABLES, flag_valid_rows),
        history=5,
        factor=2,
    )
