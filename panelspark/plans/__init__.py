"""Jobs: each reads the tables under a base folder and returns a DataFrame.

Every job takes `(spark, base_dir, ...)` where `base_dir` holds the tables as
`<name>.parquet`; optional keyword parameters have defaults. Jobs that keep a
table write it as a snapshot under the session's shared checkpoint folder.
"""
