"""Every report and job as a function of a session and a folder of archived tables.

Jobs that publish tables get a new scratch folder on every call, so they can rehearse a backfill,
a restart or a hand-over on archived data without touching production. Each ``*_sql`` module states
the results of the module beside it in DuckDB SQL, and the tests compare the two.
"""
