"""Named queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the tables defined in :mod:`tillwatch.sources.inputs`. A query that runs a job creates a new
warehouse for it in the shared directory and returns the job's stored output. Queries that can be expressed in SQL
have a reference ``.sql`` file of the same name in their package; see :mod:`tillwatch.plans.catalog`.
"""
