"""What the hand-built cases and the tests on tables share."""

from __future__ import annotations

import os

# Epoch seconds of 2024-01-01 00:00:00 UTC; hand-built cases count from it.
T0 = 1704067200


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"
