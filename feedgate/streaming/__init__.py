"""Structured Streaming versions of the batch loads.

Each function returns a ``DataStreamWriter``; set its trigger and start it. No watermarks are used: state is
stored in warehouse tables, so late rows are never dropped.
"""
