"""Domain-free DataFrame building blocks.

- ``ranking``: first rows per key and global top-k, with partial limits before shuffles.
- ``resample``: OHLCV candles per calendar bucket.
- ``growth``: daily USD totals and growth against the n-th latest observed day.
- ``textmatch``: the substring-pattern join (gram equi-join plus exact LIKE check).
- ``asof``: the newest reading of a key within a time limit.
- ``recurrence``: exponential averages and other fading sums, in stretches.
- ``similarity``: pairs of word sets that share most of their words.
- ``components``: connected components of a graph.
- ``merge``: keyed upserts and append-only inserts into partitioned Parquet tables.
"""
