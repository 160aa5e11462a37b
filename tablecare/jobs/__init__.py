"""Ready-to-run jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the fleet's collected tables as
``<name>.parquet``. Every job reads whole tables and leaves the physical plan
to Catalyst; parameters take their documented defaults and can be changed by
calling the operators directly.
"""
