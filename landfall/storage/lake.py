"""The output tables of an ingest run and their locations."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.sources.tables import read_table
from landfall.storage.bronze import BronzeStore
from landfall.storage.ledger import Ledger
from landfall.storage.quarantine import Quarantine


@dataclass(frozen=True)
class Locations:
    """Paths of the store, the ledger and the quarantine."""

    store: str
    ledger: str
    quarantine: str

    @classmethod
    def below(cls, root: str) -> "Locations":
        """Return the default layout under ``root``."""
        return cls(f"{root}/bronze", f"{root}/ledger", f"{root}/quarantine")


@dataclass(frozen=True)
class Lake:
    """A bronze store with its ledger and its quarantine."""

    store: BronzeStore
    ledger: Ledger
    quarantine: Quarantine

    @classmethod
    def open(
        cls, spark: SparkSession, locations: Locations, inherit_from: str | None = None
    ) -> "Lake":
        """Open a lake, which need not exist yet.

        If ``inherit_from`` is set, the ``file_ledger`` and ``bronze_objects`` tables in that folder
        provide the lake's initial state.
        """
        if inherit_from is None:
            return cls.at(spark, locations)
        table_names = "bronze_objects", "file_ledger"
        inherited_tables = (
            read_table(spark, inherit_from, name) for name in table_names
        )
        return cls.at(spark, locations, *inherited_tables)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        locations: Locations,
        objects: DataFrame | None = None,
        records: DataFrame | None = None,
    ) -> "Lake":
        """Build a lake that inherits the given ``objects`` and ledger ``records``."""
        return cls(
            BronzeStore(spark, locations.store, objects),
            Ledger(spark, locations.ledger, inherited=records),
            Quarantine(spark, locations.quarantine),
        )
