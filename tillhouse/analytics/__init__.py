"""Reports implemented as DataFrame transformations that do not read or write tables.

The expected inputs are the same whether they come from the landing tables, the processed zone or a database:

``users``
    Valid user rows, possibly several per user; ``landed_at`` is required to select the current profile.
``sales``
    Valid transactions with a finite total and ``created_at`` as a timestamp.
``clicks``
    Valid clicks with ``ts`` as a timestamp.
``timed_sales``, ``timed_clicks``
    ``sales`` and ``clicks``, excluding rows with a null event time.

Duplicate rows are counted unless a report states otherwise, and string comparisons are exact.
"""
