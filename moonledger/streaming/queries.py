"""Ready-made backfills: each feeds an exported table to a streaming job and reads back what that stored.

Each function takes a session and a folder of exported tables, and returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moonledger.operators.rows import aggregate
from moonledger.sources.lakehouse import Lakehouse
from moonledger.sources.landing import restore_files
from moonledger.sources.tables import DataFolder, Silver
from moonledger.streaming import summaries, telemetry
from moonledger.streaming.episode_tables import live_silver, live_timeline
