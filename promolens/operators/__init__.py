"""The analyses as DataFrame functions.

``campaigns`` (catalog campaigns, cities, warehouses), ``bases`` (sales lines,
order directory, user days, campaign lines, timeline, baskets), ``impact``,
``demand``, ``customers``, ``inventory`` and ``program``. Each ``<result>.sql``
beside them states the same result in DuckDB SQL over the input tables,
continuing the common table expressions of ``campaign_bases.sql``.
"""
