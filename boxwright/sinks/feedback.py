"""The feedback log, which records each detection shown to a user exactly once."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.functions.boxes import edges_to_click_points
from boxwright.schemas import FEEDBACK_SCHEMA, FEEDBACK_FLAG_COLUMNS, LABELS_SCHEMA
from boxwright.sinks.stores import AppendOnlyStore, exclude_existing_keys

FEEDBACK_SOURCE = "user_upload"

_JOURNAL_SCHEMA = f"""
    event_kind STRING, event_id BIGINT, id BIGINT, {LABELS_SCHEMA}, confidence DOUBLE,
    timestamp TIMESTAMP_NTZ
"""


def build_feedback_rows(boxes: DataFrame) -> DataFrame:
    """Add the constant and derived feedback columns to normalised, labelled boxes."""
    return boxes.withColumns(
        {
            "source": F.lit(FEEDBACK_SOURCE),
            **dict.fromkeys(FEEDBACK_FLAG_COLUMNS, F.lit(False)),
            **edges_to_click_points(),
            "labelname_text": F.col("label_name"),
        }
    )


class FeedbackLog:
    """The 24-column ``feedback`` table, with a journal that records each row's source event.

    The rows are uncorrected model predictions, not ground truth.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = AppendOnlyStore(spark, f"{folder}/feedback", FEEDBACK_SCHEMA)
        self._journal = AppendOnlyStore(
            spark, f"{folder}/feedback_journal", _JOURNAL_SCHEMA
        )

    def append(
        self, boxes: DataFrame, event_col: str, now: datetime | None = None
    ) -> None:
        """Append boxes, skipping those whose ``event_col`` (e.g. ``upload_id``) is already logged."""
        if self.table.loads():
            boxes = exclude_existing_keys(boxes, self.read(event_col), [event_col])
        self.append_new(boxes, event_col, now)

    def append_new(
        self, boxes: DataFrame, event_col: str, now: datetime | None = None
    ) -> None:
        """Append boxes whose events are known to be new, without checking for duplicates."""
        events = boxes.withColumns(
            {"event_kind": F.lit(event_col), "event_id": F.col(event_col)}
        )
        load_id = self.table.next_load()
        timestamp = (
            F.localtimestamp() if now is None else F.lit(str(now)).cast("timestamp_ntz")
        )
        entries = self.table.with_new_ids(events).withColumn("timestamp", timestamp)
        self.table.put(
            build_feedback_rows(self._journal.put(entries, load_id)), load_id
        )

    def read(self, event_col: str) -> DataFrame:
        """Return the feedback rows for one event kind, with the event id in ``event_col``."""
        entries = build_feedback_rows(
            self._entries().filter(F.col("event_kind") == event_col)
        )
        return entries.selectExpr(
            f"event_id AS {event_col}", *self.table.read().columns
        )

    def _entries(self) -> DataFrame:
        # A journal load is visible only after the corresponding feedback load has committed.
        return self._journal.read_loads(self.table.loads())
