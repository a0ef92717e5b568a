"""Pack the keys for a sharded Bloom filter into one shuffle row (packet) per receiving task.

The number of shards grows with the corpus, so one row per shard would eventually hold only a single key. At high shard
counts, each task therefore handles a *group* of adjacent shards, and a packet's ``sizes`` holds its key count per shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barloom.llm.batches import Columns
from barloom.llm.bloom import hash_to_bucket

MIN_GROUPS = 256
MAX_GROUP_SHARDS = 8
PACKET_SCHEMA = "group long, sizes array<int>, fingerprints array<int>"


@dataclass(frozen=True)
class ShardGroups:
    n_shards: int

    @property
    def span(self) -> int:
        """The number of shards in a group."""
        return min(max(self.n_shards // MIN_GROUPS, 1), MAX_GROUP_SHARDS)

    def pack(self, keys: np.ndarray, **values: pa.Array) -> Columns:
        """Pack ``keys`` (sorted ascending) and their non-null ``values`` into one packet per non-empty group."""
        groups, shard_indices = np.divmod(
            hash_to_bucket(keys, self.n_shards), self.span
        )
        is_group_start = np.diff(groups, prepend=-1) > 0
        offsets = np.append(np.flatnonzero(is_group_start), len(keys))
        sizes = np.bincount(
            (np.cumsum(is_group_start) - 1) * self.span + shard_indices,
            minlength=(len(offsets) - 1) * self.span,
        )
        size_lists = pa.ListArray.from_arrays(
            self.span * np.arange(len(offsets)), sizes.astype(np.int32)
        )
        packets = {"group": groups[is_group_start], "sizes": size_lists}
        for name, array in {
            "fingerprints": pa.array(keys.astype(np.int32)),
            **values,
        }.items():
            valid_indices = np.flatnonzero(array.is_valid())
            packets[name] = pa.ListArray.from_arrays(
                valid_indices.searchsorted(offsets), array.drop_null()
            )
        return packets

    def places(self, packets: pa.Table) -> np.ndarray:
        """Return the shard index within the group for each key in the flattened ``packets``."""
        return np.repeat(
            np.tile(np.arange(self.span, dtype=np.int8), len(packets)),
            flat(packets["sizes"]),
        )


def flat(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()
