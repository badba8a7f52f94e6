"""Domain-free operators built from DataFrame primitives.

``stats``: exact positional quantiles read off value counts, tile quartiles,
interpolated fences. ``reshape``: dense grids, shares, year-over-year change,
top and bottom k. ``matching``: joins of names that differ by typing errors, and of terms
to the free texts that mention them. ``ranges``: joins of moments to time spans, and sessions.
"""
