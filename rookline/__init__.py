"""rookline: online-chess activity analytics on Spark.

Raw chess-site JSON (profile polls, archive listings, landed games) goes in;
typed game, move-timing, player-history and online-session tables come out,
together with the data-quality checks that guard them.  Every job is a
DataFrame plan: Catalyst prunes columns and pushes filters into the Parquet
scans, and per-player scans are split by time bucket so a single very active
player never lands in one task.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
