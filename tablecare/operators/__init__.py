"""DataFrame operators: each takes DataFrames and returns a lazy DataFrame."""

WORK_KEY = ["database_id", "object_id", "index_id", "partition_number"]
INDEX_KEY = ["database_id", "object_id", "index_id"]
OBJECT_KEY = ["database_id", "object_id"]
SCAN_KEY = WORK_KEY + ["alloc_unit_type", "index_level", "snapshot_at"]
