"""Built-in jobs that run on an extract archive.

Each job takes a session and the archive directory, and returns a DataFrame. Jobs that write tables
also take a ``target`` warehouse directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
