"""Ready-made runs of every job over an archive of deliveries.

Each is a function of a session and the archive's folder that returns a DataFrame. Those that
store tables do so in a scratch warehouse, which lasts until the application ends. Beside each
module, ``<module>_sql`` states the expected results in DuckDB SQL for the tests.
"""
