"""Ready-made jobs over a folder of input tables.

Every job takes a session and that folder and returns a DataFrame. Jobs that store something also
take :class:`~scoped_retrieval.settings.Settings`; without them they work in a new trial workspace.

Each ``*_sql`` module states the results of the jobs beside it in plain DuckDB SQL. The tests hold
the jobs to those statements.
"""
