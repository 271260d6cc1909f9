"""Readers and writers for tables, intermediate CSVs, configs, the archive, bag stores and runs."""
