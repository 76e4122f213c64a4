"""Loading into keyed tables: insert, overwrite, upsert, replicate, create-as.

Each load writes the table's next snapshot through
:class:`jobtide.sources.warehouse.Warehouse`, which reads back the written
key columns and makes the snapshot visible only if every key is present and
unique, so a null, repeated or conflicting key fails the load without
changing the table, and the batch plan is computed only once. An upsert is
an anti-join of the current snapshot against the batch keys plus the batch:
one shuffle on the key, and the previous snapshot stays readable throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.cleaning import conform_schema, latest_per_key
from jobtide.sources.warehouse import (
    DuplicateKeyError, KeyConflictError, LoadKeyError, NullKeyError, Warehouse, key_of,
    key_problems, with_key)


def check_keys(batch: DataFrame, key: list[str], allow_repeats: bool = False) -> None:
    """Raise if ``batch`` has a null key part, or (unless allowed) a repeated key."""
    nulls, repeats = key_problems(batch, key)
    if nulls:
        raise NullKeyError(f"{nulls} rows have a null key part of {key}")
    if repeats and not allow_repeats:
        raise DuplicateKeyError(f"{repeats} keys of {key} occur more than once in the batch")


def key_conflicts(target: DataFrame, batch: DataFrame, key: list[str]) -> DataFrame:
    """Batch rows whose key is already present in ``target``."""
    return batch.join(target.select(*key).distinct(), key, "left_semi")


def load_insert(wh: Warehouse, name: str, batch: DataFrame, key: list[str]) -> int:
    """Append ``batch``, creating the table if absent.

    Fails, writing nothing, if a batch key is null, repeats in the batch or
    is already in the table. The check reads key columns only, and only the
    batch is written.
    """
    nulls, repeats = key_problems(batch.select(*key), key)
    if nulls:
        raise NullKeyError(f"{nulls} rows have a null key part of {key}")
    if repeats:
        raise KeyConflictError(f"{repeats} keys of {key} occur more than once in the batch")
    if not wh.exists(name):
        return wh.commit(name, batch, key, unique_keys=True)
    target = wh.read(name)
    if not key_conflicts(target, batch.select(*key), key).isEmpty():
        raise KeyConflictError(f"keys of {key} are already in {name!r}")
    return wh.append(name, batch)


def load_overwrite(wh: Warehouse, name: str, rows: DataFrame,
                   key: list[str] | None = None) -> int:
    """Replace the table with exactly ``rows`` (column set and types of ``rows``).

    With a key, a null or repeated key fails the load: the new rows are written
    once, checked, and dropped again, and the table keeps its content.
    """
    return wh.commit(name, rows, key)


def upsert_frame(target: DataFrame, batch: DataFrame, key: list[str],
                 order: list[str] | None = None, keep_newer: bool = False) -> DataFrame:
    """The table after merging ``batch`` into ``target`` on ``key``.

    New keys are inserted and existing keys take the batch row whole, nulls
    included. If ``order`` is given, a key repeated in the batch takes its
    greatest row by ``order``. With ``keep_newer`` (``order`` required and
    present in both), a batch row only replaces a target row that is not
    newer, so a late delivery never overwrites a later one; merging is then
    order-independent and replaying a batch changes nothing.
    """
    columns = target.columns
    if keep_newer:
        if not order:
            raise ValueError("keep_newer needs order columns")
        merged = latest_per_key(target.unionByName(batch.select(*columns)), key, order)
        return merged.select(*columns)
    if order:
        batch = latest_per_key(batch, key, order)
    batch = batch.select(*columns)
    kept = target.join(batch.select(*key), key, "left_anti").select(*columns)
    return kept.unionByName(batch)


def load_upsert(wh: Warehouse, name: str, batch: DataFrame, key: list[str],
                order: list[str] | None = None, keep_newer: bool = False,
                unique_batch: bool = False) -> int:
    """Merge ``batch`` into table ``name`` and commit the result as a new snapshot.

    A null key always fails; a repeated key fails unless ``order`` says which
    row wins. The new snapshot is swapped in only once it is fully written and
    its keys are checked; when ``order`` (or ``unique_batch``: the caller's
    plan already keeps one row per key, as :func:`latest_per_key` does) makes
    the result one row per key, the check is a scan for null key parts rather
    than a shuffle of all keys.
    """
    deduplicated = bool(order) or unique_batch
    if not wh.exists(name):
        first = latest_per_key(batch, key, order) if order else batch
        return wh.commit(name, first, key, unique_keys=deduplicated)
    target = wh.read(name)
    merged = upsert_frame(target, batch, key, order, keep_newer)
    # The newest-row merge keeps one row per key; so does a deduplicated
    # batch over a snapshot already checked under the same key.
    unique = keep_newer or (deduplicated and set(key_of(target.schema)) == set(key))
    return wh.commit(name, merged, key, unique_keys=unique)


def create_table_as(wh: Warehouse, name: str, query: DataFrame) -> int:
    """Rebuild ``name`` from a query result, replacing any earlier content."""
    return wh.commit(name, query)


def replicate_table(source: DataFrame, selected: DataFrame, replica: Warehouse, name: str,
                    key: list[str]) -> int:
    """Upsert ``selected`` rows into a replica with the source's columns, types and key.

    The replica is created with every source column; columns the selection
    lacks are null in the upserted rows, even where an earlier copy had
    values.
    """
    schema = with_key(source.schema, key)
    rows = conform_schema(selected, schema)
    if replica.exists(name) and key_of(replica.read(name).schema) not in ([], key):
        raise KeyConflictError(f"replica {name!r} has a different key")
    return load_upsert(replica, name, rows, key)


def keys_exist(candidates: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Each candidate key with ``present``: whether ``table`` holds that exact key.

    A candidate with a null key part is never present.
    """
    present = table.select(*key).distinct().withColumn("present", F.lit(True))
    return (candidates.select(*key).join(present, key, "left")
            .select(*key, F.coalesce("present", F.lit(False)).alias("present")))
