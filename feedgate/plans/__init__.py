"""Jobs that modify the warehouse: loads, load rollbacks, quarantine replays and compaction."""
