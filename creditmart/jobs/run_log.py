"""Row counts that jobs log and return to their callers."""

import logging
from collections.abc import Sequence
from datetime import date

from creditmart.sources.tables import PartitionedTable

log = logging.getLogger("creditmart")


def rows_per_date(table: PartitionedTable, **partitions: Sequence) -> dict[date, int]:
    """Log and return the row count for each requested snapshot date, read from file footers."""
    stored_counts = dict(
        table.read(**partitions).groupBy("snapshot_date").count().collect()
    )
    counts = {day: stored_counts.get(day, 0) for day in partitions["snapshot_date"]}
    for day, count in counts.items():
        log.info("%s holds %d rows for %s", table.path, count, day)
    return counts
