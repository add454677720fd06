"""An index of every key that cleaning has seen, stored beside the clean tables.

Deduplication keeps the first row of a key for good, whether rules then kept or dropped
it, so later deliveries need the keys of all earlier rows and nothing else of them.
Each full build stores them sorted, and each merge adds a part.  A lookup scans only the
stretch of keys that the new rows span: files outside it are skipped by their statistics.
After ``MAX_PARTS`` merges the parts are written together as one sorted table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.operators.keys import Measured, measure
from kiln.sinks.store import DELTA, Catalog

LAYER = "keys"
KEY = "key_value"
MAX_PARTS = 20


def write(catalog: Catalog, name: str, version: str, keys: DataFrame) -> None:
    """Store ``keys`` (column ``KEY``, each value once, NULL included) as the whole index of table ``name``."""
    catalog.write(LAYER, name, version, keys.repartitionByRange(KEY).sortWithinPartitions(KEY))


def read(catalog: Catalog, name: str) -> DataFrame:
    """All keys seen in table ``name``."""
    whole, parts = catalog.read(LAYER, name), catalog.read_parts(LAYER + DELTA, name, since=(LAYER, name))
    return whole if parts is None else whole.unionByName(parts)


def add(catalog: Catalog, name: str, version: str, keys: DataFrame) -> tuple[str, str, str]:
    """Store ``keys``, none of them seen before, and return the entry that commits them."""
    if len(catalog.parts(LAYER + DELTA, name, since=(LAYER, name))) < MAX_PARTS:
        catalog.write(LAYER + DELTA, name, version, keys.sortWithinPartitions(KEY))
        return LAYER + DELTA, name, version
    write(catalog, name, version, read(catalog, name).unionByName(keys))
    return LAYER, name, version


def unseen(catalog: Catalog, name: str, rows: DataFrame, key: str) -> DataFrame:
    """The rows, one per ``key``, whose key table ``name`` has not seen.

    The index is never shuffled while the new keys are few enough to broadcast."""
    new = measure(rows)
    low, high = new.frame.agg(F.min(key), F.max(key)).first()
    wanted = Measured(new.frame.select(F.col(key).alias("_wanted")), new.rows)
    near = F.col(KEY).isNull() if low is None else F.col(KEY).isNull() | F.col(KEY).between(low, high)
    seen = read(catalog, name).where(near).join(wanted.joinable(), F.col(KEY).eqNullSafe(F.col("_wanted")), "left_semi")
    # Keys are unique in the index, so no more are found than were asked for.
    return new.frame.join(Measured(seen, new.rows).joinable(), F.col(key).eqNullSafe(F.col(KEY)), "left_anti")
