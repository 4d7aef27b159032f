"""Predefined queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder, and returns a DataFrame. Queries that persist their
result also take an ``output`` folder and return the result as read back. The input tables are:

``diagnoses``
    Typed, uncleaned records with the ``file_date`` of their batch.
``intake_rows``
    Raw string records, before any casting, with their ``file_date``.
``resent_rows``
    Corrected files: the ``diagnoses`` columns plus a ``resent_at`` timestamp.
``diagnosis_codes``
    The lookup table of known diseases.
"""
