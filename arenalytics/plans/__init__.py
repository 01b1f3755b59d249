"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write outputs put them in a fresh folder below the session's
checkpoint directory and return what they read back.
"""
