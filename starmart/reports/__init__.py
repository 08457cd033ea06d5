"""Reports on sales and receivables.

Every report takes a session and a ``location``: the root of a stored warehouse, an extract
archive, or a ``StarSchema``. Most also take ``Filters``. Rankings group by display name, so
entities with the same name are combined, and break ties by name.
"""
