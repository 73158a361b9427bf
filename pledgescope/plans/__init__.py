"""Jobs that read the campaign tables, run operators and write results.

Each job takes ``(spark, data_dir)`` plus keyword parameters whose defaults are
the dashboard's standard request against the snapshot of 2025-04-10.
"""
