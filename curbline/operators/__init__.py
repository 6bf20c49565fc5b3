"""DataFrame transformations for the trip, request and zone tables.

Parameters named ``raw`` take unprocessed trips. Those named ``clean`` take the clean table or,
where a docstring requires additional columns, the result of ``cleaning.enrich_valid_trips``.
"""
