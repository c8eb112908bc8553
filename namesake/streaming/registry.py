"""Streaming jobs that keep the three registry tables and the four entity resolution tables up to date.

A micro-batch writes some tables more than once, so unlike in the other streams it does not use a warehouse run. Replays
are idempotent because every step compares its rows with the stored data. Each table supports only one writer, so run
only one of these jobs at a time.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from namesake.operators.rules import GRAPH_RULE, MatchRule
from namesake.sources.warehouse import Warehouse
from namesake.tables import FEED, Table

SUBMISSION_SERIES = ()
