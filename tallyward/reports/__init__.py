"""Reports grouped by subject. Each is a function from :class:`~tallyward.sources.extracts.Extracts` to a DataFrame.

Each report has a ``.sql`` file of the same name next to its code, containing the equivalent plain SQL query.
"""
