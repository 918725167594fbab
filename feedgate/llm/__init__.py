"""Operators that prepare a text corpus for language model training. See ``README.md`` in this directory for usage.

Documents are rows with a ``text`` column and, where required, an integer ``doc_id``. Unless documented otherwise,
an operator preserves all input rows and columns and adds its output columns, replacing any with the same name.
Null text is treated as an empty string, texts are processed in full, duplicate rows produce identical results, and
empty input produces empty output.
"""
