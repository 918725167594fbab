"""Parse lines from many CSV files at once, using each file's own header.

``lines`` has ``source_file``, ``line_text`` and a ``line_no`` that orders the lines within each file. Headers are
parsed once per file and joined back to the lines, so a single query plan handles any number of layouts and
no file has to pass through a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.contracts import FeedContract
from feedgate.functions import csv_text, lineage, reasons, sql
from feedgate.functions.row_rules import RowRules
from feedgate.operators.joins import lookup_join

_HAS_CONTENT = csv_text.has_content("line_text")


def file_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``header_line_no``, ``header_cells``, ``header_names`` and ``record_count`` for each non-blank file.

    ``extra_aggs`` are additional aggregations over each file's lines.
    """
    first_lines = (
        lines.where(_HAS_CONTENT)
        .groupBy("source_file")
        .agg(
            F.expr("min(line_no) AS header_line_no"),
            F.expr("min_by(line_text, line_no) AS header_text"),
            F.expr("count(*) - 1 AS record_count"),
            *extra_aggs,
        )
    )
    return (
        first_lines.selectExpr(
            "* EXCEPT (header_text)", f"{csv_text.cells('header_text')} AS header_cells"
        )
        .selectExpr("*", f"{csv_text.tidy_names('header_cells')} AS tidy_names")
        .selectExpr(
            "* EXCEPT (tidy_names)",
            f"{csv_text.suffix_duplicate_names('tidy_names')} AS header_names",
        )
    )


def record_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the non-blank data lines, each joined to its file's row in ``headers``."""
    joined = lookup_join(
        lines.where(_HAS_CONTENT), headers, ["source_file"], spread_by="line_no"
    )
    return joined.where("line_no != header_line_no")


def target_name(header_name: str, declared_headers: str, declared_targets: str) -> str:
    """Build SQL for a header's target column name. Undeclared headers just have spaces replaced by underscores."""
    declared_target = f"get({declared_targets}, int(array_position({declared_headers}, {header_name})) - 1)"
    return f"coalesce({declared_target}, replace({header_name}, ' ', '_'))"


def _resolve_layouts(headers: DataFrame, contract: FeedContract) -> DataFrame:
    """Compare each file's header with the contract. The three columns below are null for an exact match.

    ``places`` is each declared column's index in the file, or -1 if missing. ``header_fault`` is the position and
    reason of the first header error. ``cell_names`` holds the column names of a file with such an error.
    """
    declared_headers = sql.text_array(contract.headers)
    targets = sql.text_array(contract.targets)
    unknown_header_reason = reasons.write(reasons.UNKNOWN_HEADER, header="name")
    header_error = f"""IF(
        size(header_names) != {len(contract.columns)},
        named_struct('place', -1, 'reason', {sql.literal(reasons.COLUMN_COUNT)}),
        array_min(transform(header_names, (name, place) -> IF(
            array_contains({declared_headers}, name) AND array_position(header_names, name) > place,
            NULL,
            named_struct('place', place, 'reason', {unknown_header_reason})
        )))
    )"""
    column_indices = f"transform({declared_headers}, name -> int(array_position(header_names, name)) - 1)"
    # The names become map keys and must be unique, but an undeclared header can collide with another target name.
    unique_names = "transform(names, (name, at) -> IF(array_position(names, name) > at, name, concat(name, ' ', at)))"
    return headers.selectExpr(
        "* EXCEPT (header_cells, header_names, record_count)",
        f"{lineage.batch_key('source_file')} AS process_date",
        f"IF(header_names = {declared_headers}, NULL, {column_indices}) AS places",
        f"{header_error} AS header_fault",
        f"transform(header_names, name -> {target_name('name', declared_headers, targets)}) AS names",
    ).selectExpr(
        "* EXCEPT (names)",
        f"IF(header_fault IS NULL, NULL, {unique_names}) AS cell_names",
    )


def read_records(
    lines: DataFrame, contract: FeedContract, headers: DataFrame
) -> DataFrame:
    """Parse records, adding ``process_date`` and ``declared_cells`` (in contract order, null where missing)."""
    records = record_lines(lines, _resolve_layouts(headers, contract))
    num_cols = len(contract.columns)
    reordered_cells = f"transform(coalesce(places, sequence(0, {num_cols - 1})), place -> get(file_cells, place))"
    return records.selectExpr(
        "* EXCEPT (line_text)", f"{csv_text.cells('line_text')} AS file_cells"
    ).selectExpr(
        "*",
        f"IF(places IS NULL AND size(file_cells) = {num_cols}, file_cells, {reordered_cells}) AS declared_cells",
    )


def check_records(
    lines: DataFrame, contract: FeedContract, headers: DataFrame
) -> DataFrame:
    """Parse and validate records, adding ``process_date``, ``failed_reason``, ``cells`` and ``cell_names``.

    The reason comes from the first failing column in file order. Materialize the result before filtering
    on it, or predicate pushdown will re-split the line for every cell the filter references.
    """
    rules = RowRules(
        contract,
        [f"get(declared_cells, {index})" for index in range(len(contract.columns))],
    )
    source_index = "coalesce(places[failure.index], failure.index)"
    first_cell_error = f"""array_min(transform(failures, failure -> IF(
        {source_index} < 0, NULL, named_struct('place', {source_index}, 'reason', failure.reason)
    )))"""
    first_error = (
        f"IF(size(failures) = 0, header_fault, least(header_fault, {first_cell_error}))"
    )
    source_cells = "transform(cell_names, (name, place) -> get(file_cells, place))"
    validated = read_records(lines, contract, headers).selectExpr(
        "* EXCEPT (header_line_no, file_cells, declared_cells)",
        f"{rules.failures} AS failures",
        f"coalesce({source_cells}, declared_cells) AS cells",
    )
    return validated.selectExpr(
        "* EXCEPT (places, header_fault, failures)",
        f"coalesce({first_error}.reason, '') AS failed_reason",
    )
