"""Batch jobs and reports, with one package per subject area.

Each module defines its DataFrame transformations, followed by the report entry point: a function
of ``(spark, data_dir)`` that reads the inputs and applies the defaults. The entry point also takes
``target`` if it writes a table, and ``rules`` if the summary's business rules affect it.
"""
