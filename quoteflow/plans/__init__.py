"""Jobs: each reads the landed tables under a folder, runs operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that write layers take the warehouse root as a
further argument or, when it is not given, use a fresh folder under the session's
checkpoint directory.
"""
