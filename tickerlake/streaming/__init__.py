"""Structured Streaming jobs: latest snapshot, snapshot candles, news upsert, daily
sentiment, coin mentions and daily market totals, each restartable from its checkpoint."""
