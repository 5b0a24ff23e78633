"""Readers for the inputs the jobs receive: Parquet tables and delimited text."""

from prepframe.sources.tables import read_csv, read_delimited, read_table
from prepframe.sources.passengers import PASSENGER_RAW_SCHEMA, clean_passengers, read_passengers

__all__ = ["read_csv", "read_delimited", "read_table", "PASSENGER_RAW_SCHEMA",
           "clean_passengers", "read_passengers"]
