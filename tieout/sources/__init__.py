"""Input data sources: Parquet tables, CSV files and workbooks."""
