"""Access to a chat service's stored logs and the derived views that most jobs use as input."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline

from hushgate.formats import ALL_FORMATS, MIN_SEQ, BLOCK, MESSAGE, WORD, RecordFormat
from hushgate.operators.blocking import BlockHistory
from hushgate.operators.censoring import with_replacement_counts
from hushgate.operators.ingest import parse_records, rejects, union_all, with_source
from hushgate.operators.rules import get_active_rules
from hushgate.operators.timeline import ON_ARRIVAL
from hushgate.operators.verdicts import judge
from hushgate.sources.datasets import InputData, read_table, repartition_small_scan


@dataclass(frozen=True)
class ChatLogs:
    """The logs in `data`, optionally limited to `seq <= up_to_seq`. Each log is read only when a view needs it."""

    spark: SparkSession
    data: InputData
    up_to_seq: int | None = None

    def raw(self, record_format: RecordFormat) -> DataFrame:
        """Return all records of one log, including blank and malformed ones."""
        df = read_table(self.spark, self.data, record_format.log)
        return df if self.up_to_seq is None else df.filter(col("seq") <= self.up_to_seq)

    def all_records(self) -> DataFrame:
        """Return the raw records of all three logs, tagged with their `source`."""
        return union_all(
            with_source(self.raw(record_format), record_format)
            for record_format in ALL_FORMATS
        )

    def rejects(self) -> DataFrame:
        """Return the malformed records of all three logs."""
        return union_all(
            rejects(self.raw(record_format), record_format)
            for record_format in ALL_FORMATS
        )

    def parsed(self, record_format: RecordFormat) -> DataFrame:
        """Return the parsed messages or rule events of one log."""
        return parse_records(self.raw(record_format), record_format)

    def texts(self) -> DataFrame:
        """Return the messages for text-processing jobs, repartitioned across all cores if the log is small."""
        return parse_records(repartition_small_scan(self.raw(MESSAGE)), MESSAGE)

    def block_list(self) -> DataFrame:
        """Return the user pairs that are blocked as of the latest event."""
        return get_active_rules(self.parsed(BLOCK), BLOCK)

    def block_history(self) -> BlockHistory:
        """Return the block history for point-in-time lookups."""
        return BlockHistory(self.parsed(BLOCK))

    def word_list(self) -> DataFrame:
        """Return the entries that are banned as of the latest event."""
        return get_active_rules(self.parsed(WORD), WORD)

    def judged(self, unicode_case: bool = False) -> DataFrame:
        """Return every message with its `verdict` and `text_after`, applying the rules active when it arrived."""
        return judge(
            self.texts(),
            self.parsed(BLOCK),
            self.parsed(WORD),
            unicode_case=unicode_case,
        )

    def mask_hits(self) -> DataFrame:
        """Return one row per delivered message and masked `entry`, with the number of `replacements`."""
        delivered = self.block_history().passing(
            with_replacement_counts(self.texts(), self.parsed(WORD), ON_ARRIVAL)
        )
        return (
            delivered.select("*", inline("turns"))
            .drop("turns")
            .filter(col("replacements") > 0)
        )

    def split_points(
        self, num_parts: int, record_format: RecordFormat = MESSAGE
    ) -> list[int]:
        """Return the boundaries, rounded down, that split a log's seq range into `num_parts` equal intervals."""
        min_seq, max_seq = (
            self.raw(record_format).agg(F.min("seq"), F.max("seq")).first()
        )
        if min_seq is None:
            return [MIN_SEQ] * (num_parts - 1)
        return [
            min_seq + (max_seq - min_seq) * i // num_parts for i in range(1, num_parts)
        ]

    def cut(self, cutoff_seq: int | None = None) -> int:
        """Return the cutoff between earlier and later records, defaulting to the midpoint of the message log."""
        return self.split_points(2)[0] if cutoff_seq is None else cutoff_seq
