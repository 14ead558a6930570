"""One ``(spark, data_dir)`` entry point per named query.

``data_dir`` is a folder holding the project's tables as ``<name>.parquet``.
Each function reads what it needs with explicit schemas and returns a lazy
DataFrame; nothing is collected to the driver.
"""
