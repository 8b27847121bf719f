"""Named jobs: each reads the monitoring tables from a folder and returns a DataFrame.

Every job takes ``(spark, tables_dir, ...)`` with keyword parameters that
have defaults, so a scheduler can run it as is or with other parameters.
"""
