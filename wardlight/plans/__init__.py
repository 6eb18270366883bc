"""Named queries: each is a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables described in ``sources.tables``. Queries that are jobs also
write their outputs; see :func:`wardlight.plans.inputs.output_store` for the location. Most queries
have a companion ``.sql`` file of the same name with the equivalent query in plain DuckDB SQL.
"""
