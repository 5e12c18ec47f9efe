"""Low-cardinality values for a small export in which ties, duplicates, nulls and boundary values are common.

All data is synthetic, including the corrupted payloads.
"""

from __future__ import annotations

import json
import math
import random
from tests import builders as build

HOT_ENTITY = "det-000000007"
EDGE_CASE_ENTITIES = [
    "det-999999999",
    "DET-000000007",
    "det-000000007 ",
    "det-000000008\n",
    "",
    "探针",
    "ｚ",
    "😀",
]
RUN_IDS = [
    "scheduled__2025-03-05T00:00:00+00:00",
    "manual 1",
    "Manual 1",
    "c",
    "never-recorded",
]
MODELS = ["signal_tree", "Signal_Tree", "other"]
