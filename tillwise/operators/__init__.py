"""Analytics operators, implemented as DataFrame transformations.

An argument named ``tx`` is a DataFrame of enriched transactions: the ledger's columns plus
``revenue_cents``, ``revenue`` and ``event_time`` (see :mod:`tillwise.operators.enrichment`).
Unless documented otherwise, rows are not deduplicated, string comparisons are exact, null keys
form their own group, and sums and means ignore nulls.
"""
