"""User-level jobs: each function takes a ``Warehouse`` and returns a lazy DataFrame.

- ``rankings``: top coins, gainers, coin directory.
- ``market``: reported change, volume and cap growth, daily totals.
- ``news``: sentiment, latest news, coin mentions, quarantine, de-duplication.
- ``prices``: candles, sparklines, coin metrics, chart series, history gaps.
- ``quality``: schema and calendar checks, mapping conflicts, clean merges.
- ``portfolio``: holdings append, rejects, per-user summary.
- ``refresh``: the dashboard and coin-page publishing entry points.
"""
