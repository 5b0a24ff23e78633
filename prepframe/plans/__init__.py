"""End-to-end jobs over the house-sales and passenger tables.

Each function takes ``(spark, base_dir)``, reads the Parquet tables under
``base_dir`` and returns a DataFrame; nothing is collected unless a step's
output decides the schema of the next one (column drops, level lists).
"""
