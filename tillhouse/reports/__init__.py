"""Reports implemented as DataFrame transformations, with no source reads or output writes.

Reports that accept `by` group their metrics by those columns: per store by default, per store-day
with `STORE_DAY_KEY`, or as a grand total with `()`.
"""
