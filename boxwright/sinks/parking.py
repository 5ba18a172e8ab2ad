"""Dead-letter queue for images whose format has no installed decoder.

Images are stored with their bytes in the ``parked`` table, keyed by a ``ticket`` hashed from their
name and content. A replay stores the recovered images before appending outcomes to ``replayed``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwright.counting import materialize_with_count
from boxwright.operators.pictures import IS_MISSING_DECODER, filter_readable, unreadable
from boxwright.operators.skew import filter_by_keys
from boxwright.runtime import materialize, rebalance_scan
from boxwright.sinks.stores import AppendOnlyStore
from boxwright.sinks.tables import write_report

DEAD_LETTER_COUNT_EXPR = f"count_if({IS_MISSING_DECODER})"

_REPLAY_RESULT_SCHEMA = "ticket STRING, outcome STRING, error STRING, pixel_md5 STRING"


class DeadLetterQueue:
    """Dead-letter queue for the image store in ``folder``.

    ``metadata_schema`` declares the columns stored with each image, and ``name`` lists the subset
    of them that identifies its source.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        metadata_schema: str,
        name: Sequence[str],
    ):
        schema = f"ticket STRING, {metadata_schema}, data_md5 STRING, reason STRING, image_data BINARY"
        self.parked = AppendOnlyStore(spark, f"{folder}/parked", schema)
        self.replayed = AppendOnlyStore(
            spark, f"{folder}/replayed", _REPLAY_RESULT_SCHEMA
        )
        self._folder, self._name = folder, list(name)

    def among(self, checked_df: DataFrame) -> DataFrame:
        """Return the checked images that have no decoder, each with its ``ticket``."""
        ticket = F.sha2(F.concat("data_md5", F.concat_ws("/", *self._name)), 256)
        unsupported_df = checked_df.filter(IS_MISSING_DECODER).withColumn(
            "data_md5", F.md5("image_data")
        )
        return unsupported_df.withColumns({"ticket": ticket, "reason": F.col("error")})

    def park(self, dead_letters: DataFrame) -> None:
        """Enqueue the rows returned by ``among``, skipping tickets that are already stored."""
        self.parked.insert_new(dead_letters, ["ticket"])

    def listing(self) -> DataFrame:
        """Return all entries without their bytes. Pending entries have ``outcome`` ``parked``."""
        dead_letters = self.parked.read().drop("image_data")
        return dead_letters.join(self.replayed.read(), "ticket", "left").fillna(
            "parked", ["outcome"]
        )

    def replay(
        self,
        decode: Callable[[DataFrame], DataFrame],
        save: Callable[[DataFrame], None],
    ) -> DataFrame:
        """Retry pending images with ``decode`` and pass the readable ones to ``save``.

        Each image is marked ``recovered``, is marked ``rejected_on_replay`` and reported, or stays
        pending if it still has no decoder. After an interrupted replay, ``save`` receives the same
        images again. Returns the updated ``listing``.
        """
        if not self.parked.loads():
            return self.listing()
        pending_tickets = materialize(
            self.listing().filter("outcome = 'parked'").select("ticket")
        )
        decoded_df = decode(
            filter_by_keys(
                rebalance_scan(self.parked.read()), pending_tickets, "ticket"
            )
        )
        resolved_df, n_resolved = materialize_with_count(
            decoded_df.filter(f"{IS_MISSING_DECODER} IS NOT TRUE")
        )
        if n_resolved:
            save(filter_readable(resolved_df))
            outcome = F.expr("IF(error IS NULL, 'recovered', 'rejected_on_replay')")
            self.replayed.append(resolved_df.withColumn("outcome", outcome))
        write_report(
            unreadable(self.listing(), *self._name), self._folder, "rejected_on_replay"
        )
        return self.listing()
