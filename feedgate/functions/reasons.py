"""Rejection reasons for quarantined rows, with helpers to format and parse them."""

import re

from feedgate.functions import sql

# Do not reword these templates: existing quarantine tables contain the messages and reports match on them.
UNKNOWN_FEED = "{feed} not found in the schema"
COLUMN_COUNT = "Mismatch in the count of cols"
UNKNOWN_HEADER = "CSV template failure:Col not in schema : {header}"
NULL_KEY = "PK is null : {header}"
TYPE_MISMATCH = (
    "CSV template failure:Data type mismatch for {header} expected {type} got {cell}"
)
MISSING_FORMAT = "format is not set in the schema for {header}"
UNKNOWN_TYPE = "CSV template failure:datatype Some(({type},)) not found for : {header} in the schema provided"
DUPLICATE_IN_BATCH = "Duplicate record failure in raw"
DUPLICATE_IN_TABLE = "Duplicate record failure"


def write(template: str, **values: str) -> str:
    """Return SQL that renders a reason template, given a SQL expression for each ``{placeholder}``."""
    parts = re.split(r"\{(\w+)\}", template)
    arguments = [
        values[part] if index % 2 else sql.literal(part)
        for index, part in enumerate(parts)
    ]
    return f"concat({', '.join(arguments)})"


def _prefix_regex(template: str) -> str:
    return "(?s)^" + re.escape(template.partition("{")[0])


# Maps each rule name used in reports to a regex that captures the header name from the reason.
_RULES = {
    "repeat_in_batch": _prefix_regex(DUPLICATE_IN_BATCH) + r"()\z",
    "already_stored": _prefix_regex(DUPLICATE_IN_TABLE) + r"()\z",
    "column_count": _prefix_regex(COLUMN_COUNT) + r"()\z",
    "null_key": _prefix_regex(NULL_KEY) + "(.*)",
    "unknown_header": _prefix_regex(UNKNOWN_HEADER) + "(.*)",
    "type_mismatch": _prefix_regex(TYPE_MISMATCH) + "(.*?) expected ",
}


def classify_reason(reason: str) -> str:
    """Return SQL that parses a reason into a struct of ``rule_name`` and ``header_name`` (empty if there is none)."""
    branches = " ".join(
        f"WHEN {sql.matches(reason, regex)} THEN "
        f"named_struct('rule_name', '{rule}', 'header_name', regexp_extract({reason}, {sql.literal(regex)}, 1))"
        for rule, regex in _RULES.items()
    )
    return f"CASE {branches} ELSE named_struct('rule_name', 'other', 'header_name', '') END"
