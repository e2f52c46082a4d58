"""Raw source ingestion: declared schemas, Parquet tables, CSV files and help-desk exports."""
