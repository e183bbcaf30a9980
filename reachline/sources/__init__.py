"""Input readers for Parquet, CSV, workbooks, catalog tables and the source database."""
