"""DataFrame-to-DataFrame transformations, grouped by domain.

`history` always refers to stored export rows, covering any number of snapshots and accounts.
"""
