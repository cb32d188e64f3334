"""Finding hashed word sequences that several shards of a corpus hold.

A shard is a group of rows small enough for one task.  It sends the distinct
hashes of its sequences to groups by value, packed into binary blocks rather
than a row each; every group answers each shard with those that others hold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Keys = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys, all first bytes before all second bytes and so on: neighbours share their high bytes, so it compresses."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_keys(block: bytes) -> np.ndarray:
    planes = np.frombuffer(block, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view(">u8").ravel().astype(np.uint64)


def _in_blocks(owner_name: str, owners: np.ndarray, other_name: str, other: int, keys: np.ndarray) -> pa.Table:
    """``keys`` sorted by owner, as one block per owner."""
    numbers, begins = np.unique(owners, return_index=True)
    blocks = [pack_keys(part) for part in np.split(keys, begins[1:])] if len(numbers) else []
    return pa.table({owner_name: pa.array(numbers, pa.int64()), other_name: pa.array([other] * len(numbers), pa.int64()),
                     "keys": pa.array(blocks, pa.binary())})


def shared_keys(sharded: DataFrame, keys_of: Keys, earlier_only: bool = False) -> DataFrame:
    """For each ``shard``, blocks of its keys that another shard holds too.

    ``keys_of`` maps a shard's rows to keys and the group of each.  With
    ``earlier_only`` a key is returned only where a shard of a lower number has it.
    """

    def send(rows: pa.Table) -> pa.Table:
        keys, groups = keys_of(rows)
        keys, places = np.unique(keys, return_index=True)
        groups = groups[places]
        order = np.argsort(groups, kind="stable")
        return _in_blocks("bin", groups[order], "shard", rows["shard"][0].as_py(), keys[order])

    def meet(blocks: pa.Table) -> pa.Table:
        parts = [unpack_keys(block.as_py()) for block in blocks["keys"]]
        shards = np.repeat(blocks["shard"].to_numpy(), [len(part) for part in parts])
        keys = np.concatenate(parts)
        order = np.lexsort((shards, keys))
        keys, shards = keys[order], shards[order]
        again = np.zeros(len(keys), bool)
        again[1:] = keys[1:] == keys[:-1]
        if not earlier_only:
            again[:-1] |= again[1:]
        keys, shards = keys[again], shards[again]
        order = np.argsort(shards, kind="stable")
        return _in_blocks("shard", shards[order], "bin", blocks["bin"][0].as_py(), keys[order]).select(["shard", "keys"])

    return sharded.groupBy("shard").applyInArrow(send, "bin long, shard long, keys binary") \
                  .groupBy("bin").applyInArrow(meet, "shard long, keys binary")


def all_keys(blocks: pa.Table) -> np.ndarray:
    """The sorted keys of a shard's answers."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(unpack_keys(b.as_py()) for b in blocks["keys"])]))


def holds(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are among ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys
