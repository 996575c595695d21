"""Readers: Parquet tables, API pages, survey workbooks, boundary files and JDBC relations."""
