"""Upserts into large tables where each batch changes only a few rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.merge import get_latest_per_key
from tallyhouse.sources.store import MOST_FOLDERS, Transaction, Snapshot


@dataclass(frozen=True)
class KeyedTable:
    """A table that batches upsert by key, writing only the affected rows.

    For each key, the row ranked highest by ``precedence`` wins, or the last written if it is unset.
    After ``most_parts`` writes, the table is compacted to remove superseded rows.
    """

    name: str
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ()
    most_parts: int = MOST_FOLDERS

    def read(self, snapshot: Snapshot, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``among``."""
        df = snapshot.read(self.name)
        if among is None:
            return df
        return df.join(among, among.columns, "left_semi").select(*df.columns)

    def merge(self, txn: Transaction, updates_df: DataFrame) -> None:
        """Upsert ``updates_df``, which must have one row per key."""
        if self.precedence and self.name in txn:
            existing_df = self.read(txn, among=updates_df.select(*self.keys))
            updates_df = get_latest_per_key(
                updates_df.unionByName(existing_df), self.keys, self.precedence
            )
        txn.update(self.name, updates_df, self.keys, self.most_parts)
