"""The current state of the ledger and the store, for read-only jobs.

If the input folder also contains a lake, the lake takes precedence. Otherwise, reads fall back to
the pre-existing ledger and store in the input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.tables import read_for_parsing, read_table
from landfall.storage.bronze import BronzeStore
from landfall.storage.lake import Locations
from landfall.storage.ledger import Ledger


def current_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ledger records in the six-column schema."""
    ledger = Ledger(spark, Locations.below(data_dir).ledger)
    return (
        ledger.read() if ledger.exists() else read_table(spark, data_dir, "file_ledger")
    )


def open_current_store(
    spark: SparkSession, data_dir: str, for_parsing: bool = False
) -> BronzeStore:
    """Open the bronze store, including inherited objects and everything landed since."""
    inherited = (read_for_parsing if for_parsing else read_table)(
        spark, data_dir, "bronze_objects"
    )
    return BronzeStore(spark, Locations.below(data_dir).store, inherited)


def read_current_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, modification time, size and digest of each stored object."""
    return open_current_store(spark, data_dir).objects()
