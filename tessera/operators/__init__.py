"""DataFrame-to-DataFrame operators.

None of them creates a session. Table rows stay on the executors; the driver only sees
counts and model pieces of a checked size (item-factor chunks for recommendations).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame


class Checked(NamedTuple):
    """Rows that passed validation, and the raw rows that were quarantined."""

    valid: DataFrame
    rejects: DataFrame
