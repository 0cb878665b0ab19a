"""Find the anchors that occur in several shards, and the owner of each: the first document that contains it.

Anchors are shuffled as packed lists, one per sender and receiver. In a direct all-to-all exchange, the number of lists
would grow quadratically with the shard count and each would soon hold a single anchor. Anchors are therefore routed
to their buckets in multiple hops, each replacing one digit of the sender's id with the matching digit of the bucket id.
Intermediate nodes merge and deduplicate anchors before forwarding them, and replies return along the same route.

Each node thus exchanges lists with a bounded number of peers and holds about one shard's worth of anchors,
regardless of corpus size or how many shards share an anchor.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.llm import arrays
from duecast.llm.tables import group_by_partition_id

# A key packs a bucket id in its high 32 bits and a code in its low 32 bits. ``sizes`` is the list's code count per bucket.
ANCHOR_LIST_SCHEMA = "sender int, receiver int, buckets array<int>, sizes array<int>, codes array<int>, owners array<long>"


@dataclass(frozen=True)
class Exchange:
    """A multi-hop shuffle whose node ids have ``n_hops`` digits in base ``radix``. Routes start at shards and end at buckets."""

    radix: int
    n_hops: int

    @classmethod
    def among(cls, n_shards: int, fan_out: int) -> Exchange:
        """Build the exchange with the fewest hops, then the fewest nodes, in which no node sends over ``fan_out`` lists."""
        n_hops = next(n for n in count(1) if fan_out**n >= n_shards)
        return cls(
            next(radix for radix in count(1) if radix**n_hops >= n_shards), n_hops
        )

    @property
    def n_nodes(self) -> int:
        """The number of buckets, which is also the number of nodes after each hop."""
        return self.radix**self.n_hops

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Map anchor hashes to keys. There are at least as many buckets as shards, so 32 bits suffice within a bucket."""
        return (hashes % np.uint64(self.n_nodes << 32)).view(np.int64)

    def lists(
        self, sender: int, keys: np.ndarray, doc_ids: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Pack a sender's distinct anchors by receiver, each with its first document. ``doc_ids`` must be sorted ascending."""
        unique_keys, first_indices = np.unique(keys, return_index=True)
        # Preserve input order within each bucket so that equal ids stay adjacent and compress well.
        first_indices = np.sort(unique_keys >> 32 << 32 | first_indices) & 0xFFFFFFFF
        keys = keys[first_indices]
        stride = self.radix ** (self.n_hops - 1 - hop)
        prefixes = (keys >> 32) // stride
        offsets = np.append(np.flatnonzero(arrays.changes(prefixes)), len(keys))
        receivers = (
            sender
            + (prefixes[offsets[:-1]] % self.radix - sender // stride % self.radix)
            * stride
        )
        return _pack_anchor_lists(
            np.full(len(receivers), sender),
            receivers,
            offsets,
            keys,
            doc_ids[first_indices],
        )

    def answers(self, anchor_lists: DataFrame, hop: int = 0) -> DataFrame:
        """Filter the lists to anchors that occur in several shards, and resolve their corpus-wide owners."""
        by_receiver = group_by_partition_id(anchor_lists, "receiver", self.n_nodes)
        if hop == self.n_hops - 1:
            return by_receiver.applyInArrow(
                lambda received: _resolve_shared_anchors(
                    received, received.slice(0, 0)
                ),
                ANCHOR_LIST_SCHEMA,
            )
        forwarded = by_receiver.applyInArrow(
            lambda received: self._pass_on(received, hop + 1), ANCHOR_LIST_SCHEMA
        )
        replies = group_by_partition_id(
            self.answers(forwarded, hop + 1), "sender", self.n_nodes
        )
        return by_receiver.cogroup(replies).applyInArrow(
            _resolve_shared_anchors, ANCHOR_LIST_SCHEMA
        )

    def _pass_on(self, received: pa.Table, hop: int) -> pa.Table:
        keys, doc_ids, _ = unpack_anchor_lists(received)
        order = np.argsort(doc_ids, kind="stable")
        return self.lists(
            received["receiver"][0].as_py(), keys[order], doc_ids[order], hop
        )


def unpack_anchor_lists(
    anchor_lists: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened keys and owners, and the offsets that delimit each list."""
    (buckets, _), (sizes, _) = arrays.from_list_array(
        anchor_lists["buckets"]
    ), arrays.from_list_array(anchor_lists["sizes"])
    (codes, offsets), (owners, _) = arrays.from_list_array(
        anchor_lists["codes"]
    ), arrays.from_list_array(anchor_lists["owners"])
    return (
        np.repeat(buckets.astype(np.int64) << 32, sizes) | codes.view(np.uint32),
        owners,
        offsets,
    )


def _pack_anchor_lists(
    senders: np.ndarray,
    receivers: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    owners: np.ndarray,
) -> pa.Table:
    """Pack keys and owners into the lists delimited by ``offsets``, dropping empty lists."""
    run_boundaries = np.union1d(np.flatnonzero(arrays.changes(keys >> 32)), offsets)
    run_offsets = np.searchsorted(run_boundaries, offsets)
    columns = {
        "sender": senders.astype(np.int32),
        "receiver": receivers.astype(np.int32),
        "buckets": arrays.to_list_array(
            (keys[run_boundaries[:-1]] >> 32).astype(np.int32), run_offsets
        ),
        "sizes": arrays.to_list_array(
            np.diff(run_boundaries).astype(np.int32), run_offsets
        ),
        "codes": arrays.to_list_array(keys.astype(np.int32), offsets),
        "owners": arrays.to_list_array(owners, offsets),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _resolve_shared_anchors(received: pa.Table, replies: pa.Table) -> pa.Table:
    """Keep the anchors listed by several senders or reported as shared by downstream nodes, and resolve their owners."""
    (keys, doc_ids, offsets), (reply_keys, reply_owners, _) = unpack_anchor_lists(
        received
    ), unpack_anchor_lists(replies)
    unique_keys, anchor_indices, n_senders = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    owners = np.full(len(unique_keys), np.iinfo(np.int64).max)
    is_shared = n_senders > 1
    np.minimum.at(owners, anchor_indices, doc_ids)
    reply_indices = np.searchsorted(unique_keys, reply_keys)
    owners[reply_indices], is_shared[reply_indices] = reply_owners, True
    shared_indices = np.flatnonzero(is_shared[anchor_indices])
    endpoints = received["sender"].to_numpy(), received["receiver"].to_numpy()
    return _pack_anchor_lists(
        *endpoints,
        np.searchsorted(shared_indices, offsets),
        keys[shared_indices],
        owners[anchor_indices[shared_indices]],
    )
