"""Helpers for quoting and composing SQL expression strings."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase


def literal(text: str) -> str:
    """Return an escaped SQL string literal that evaluates to exactly ``text``."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    # Spark substitutes ${name} variables before parsing, even inside quotes.
    return "'" + escaped.replace("${", "$\\{") + "'"


def name(column: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + column.replace("`", "``") + "`"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def text_array(texts: Iterable[str]) -> str:
    return f"CAST({array(map(literal, texts))} AS ARRAY<STRING>)"


def case(text: str, results: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a ``CASE`` expression that maps ``text`` through ``results``. Values with equal results share a branch."""
    values_by_expr: dict[str, list[str]] = {}
    for value, expr in results.items():
        values_by_expr.setdefault(expr, []).append(literal(value))
    branches = " ".join(
        f"WHEN {text} IN ({', '.join(values)}) THEN {expr}"
        for expr, values in values_by_expr.items()
    )
    return f"CASE {branches} ELSE {otherwise} END" if branches else otherwise


def let(variable: str, value: str, body: str) -> str:
    """Bind ``value`` to ``variable`` in ``body``, so it is evaluated once however often it is referenced."""
    return f"transform(array({value}), {variable} -> {body})[0]"


def matches(text: str, regex: str) -> str:
    """Check whether the Java regular expression ``regex`` matches anywhere in ``text``."""
    return f"({text} RLIKE {literal(regex)})"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters. Avoids ``lower``, whose first call in a JVM takes seconds to load Unicode tables."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def all_of(conditions: Iterable[str]) -> str:
    return f"({' AND '.join(conditions) or 'true'})"


def is_finite(number: str) -> str:
    """Check that ``number`` is neither infinite nor NaN. Relies on Spark ordering NaN above every other double."""
    return f"(abs({number}) < double('Infinity'))"
