"""Landing folder that feeds a stored table to a streaming query in incremental loads."""

import logging

from pyspark.sql import DataFrame

from trendrank.sources.loads import is_before_max, is_after_max
from trendrank.sources.scratch import materialize
from trendrank.sources.tables import AppendTable, OverwriteTable

log = logging.getLogger(__name__)


class Inbox(OverwriteTable):
    """Retains the latest two loads of ``rows`` and the ``key`` of every row from earlier loads."""

    def __init__(self, path: str, rows: DataFrame, key: str, order: str) -> None:
        super().__init__(rows.sparkSession, path, rows.schema)
        self.rows, self.key, self.order = rows, key, order
        self._older = AppendTable(self.spark, f"{path}_landed", rows.select(key).schema)
        self.folder.create()

    def land(self, load: DataFrame) -> None:
        for batch_id in self.batches()[-2:-1]:
            self._older.append(self.read(before=batch_id + 1), batch_id)
        self.replace(load)

    def not_landed(self) -> DataFrame:
        """Return the rows not yet loaded, identified by key because ``order`` may have ties.

        Late rows that sort before already loaded ones are included, and a warning is logged.
        """
        if not self.batches():
            return self.rows
        recent_rows = self._scan(map(self._path, self.batches()))
        is_new = is_after_max(recent_rows, self.order)
        landed_keys = self._older.read().unionByName(recent_rows.select(self.key))
        candidate_keys = self.rows.filter(~is_new).select(*{self.key, self.order})
        missing_keys = materialize(
            candidate_keys.join(landed_keys, self.key, "left_anti")
        )
        if missing_keys.isEmpty():
            return self.rows.filter(is_new)
        if late_count := missing_keys.filter(
            is_before_max(recent_rows, self.order)
        ).count():
            log.warning(
                "%d rows reach %s out of %s order",
                late_count,
                self.folder.path,
                self.order,
            )
        missing_rows = materialize(self.rows.join(missing_keys, self.key, "left_semi"))
        return self.rows.filter(is_new).unionByName(missing_rows)
