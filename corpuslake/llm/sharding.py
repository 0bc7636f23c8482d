"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has a preference order over the slots of a prime-sized lookup table, derived only from its name.
Shards claim their most preferred free slot in round-robin order. Their slot counts differ by at most one,
and adding or removing a shard reassigns little more than that shard's share of the rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from corpuslake.runtime import small_table

DEFAULT_SLOTS = 65_537
# Limits the broadcast size while still allowing 100 slots each for 10,000 shards.
MAX_SLOTS = 1 << 20


def shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names are stable as the count grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def slot_preferences(shard: str, slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. ``slots`` is prime, so any step visits every slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def build_lookup_table(shards: Sequence[str], slots: int = DEFAULT_SLOTS) -> list[str]:
    """Return the shard assigned to each slot. The result is independent of the order of ``shards``."""
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % divisor == 0 for divisor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime below {MAX_SLOTS}, not {slots}")
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError(f"name between 1 and {slots} shards, each once")
    preferences = {shard: slot_preferences(shard, slots) for shard in sorted(shards)}
    shard_by_slot: dict[int, str] = {}
    for shard in islice(cycle(preferences), slots):
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    *,
    key: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add the ``slot`` that each row's key hashes to and the corresponding ``shard``, without a shuffle.

    Keys are hashed as strings, so widening the key type does not change assignments. Equal keys share a
    shard, as do all null keys. Other columns do not affect the assignment. Duplicate rows are preserved,
    empty input produces empty output, and existing ``slot`` or ``shard`` columns are replaced.
    """
    lookup = small_table(
        df.sparkSession,
        list(enumerate(build_lookup_table(shards, slots))),
        "slot int, shard string",
    )
    slot = pmod(xxhash64(col(key).cast("string")), lit(slots)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        broadcast(lookup), with_slot["slot"] == lookup["slot"], "left"
    ).drop(lookup["slot"])


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new Parquet directory partitioned by shard, and read it back.

    A shard that is too large for one task is split across multiple files.
    """
    df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
