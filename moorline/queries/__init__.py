"""Built-in jobs that run on an archive directory.

Each job is a function that takes ``(spark, folder)`` and returns a DataFrame; see
:class:`moorline.sources.archive.Archive` for the directory layout. Port, visit and call jobs also
accept a warehouse root, in which case they read its stored tables. All other jobs reject one.

Where applicable, jobs accept ``rules``, ``day``, ``area``, ``mmsi`` or ``port``. Jobs that write
tables accept an ``output`` directory. If it is omitted, the tables are temporary and last until the
application ends.

Most jobs have an adjacent ``.sql`` file of the same name with the equivalent query in DuckDB SQL.
"""
