"""Size thresholds for choosing between equivalent query plans. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark session configuration."""

    setting: str
    default: int
    least: int = 1

    def of(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < self.least:
            raise ValueError(
                f"{self.setting} must be at least {self.least}, not {value}."
            )
        return value


# Maximum row count and entry size for inlining a word list into every task. Anything larger is matched with a join.
INLINE_WORD_ROWS = ConfigurableLimit("spark.hushgate.inlineWordRows", 20_000)
INLINE_ENTRY_BYTES = ConfigurableLimit("spark.hushgate.inlineEntryBytes", 512)

# Maximum events per rule that an as-of lookup compares with a row, and the page size for splitting longer histories.
EVENTS_PER_RULE = ConfigurableLimit("spark.hushgate.eventsPerRule", 256)
EVENTS_PER_PAGE = ConfigurableLimit("spark.hushgate.eventsPerPage", 40, least=2)

# Maximum rows per key sorted in one task; longer histories are split into slices.
ROWS_PER_SLICE = ConfigurableLimit("spark.hushgate.rowsPerSlice", 250_000)

# Maximum rows that a matrix multiplication task expands, and partial sums that it holds in memory.
NUMBERS_PER_TILE = ConfigurableLimit("spark.hushgate.numbersPerTile", 2_000_000)

# Maximum neighbours per adjacency list; higher-degree users are split across several lists.
NEIGHBOURS_PER_LIST = ConfigurableLimit("spark.hushgate.neighboursPerList", 10_000)

# Maximum number of 8-byte key hashes to broadcast when prefiltering the other side of a join.
BROADCAST_KEYS = ConfigurableLimit("spark.hushgate.broadcastKeys", 2_000_000, least=0)

# Minimum pair count at which it is worth letting messages with no matching block bypass the join, and the maximum
# pair count for broadcasting the Bloom filter that this requires (two bytes per pair).
BYPASS_FROM_PAIRS = ConfigurableLimit(
    "spark.hushgate.bypassFromPairs", 200_000, least=0
)
BROADCAST_FILTER_KEYS = ConfigurableLimit(
    "spark.hushgate.broadcastFilterKeys", 100_000_000, least=0
)

# Maximum slots a batch looks up in a stored table before using a full scan, and the row group size for data skipping.
SLOTS_PER_SCAN = ConfigurableLimit("spark.hushgate.slotsPerScan", 5_000, least=0)
ROW_GROUP_BYTES = ConfigurableLimit("spark.hushgate.rowGroupBytes", 512 * 1024)
