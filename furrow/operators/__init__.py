"""DataFrame transformations, independent of storage paths.

Tables grow with the number of states, not years. Raw data can be arbitrarily skewed by state, so it only goes through
aggregations with a map-side combine, or salted joins. Once aggregated to one row per year or month, each state is
small enough for window functions and collected lists. A partition by year is never small.
"""
