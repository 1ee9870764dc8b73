"""Find word windows that occur more than once in a corpus and report them to the blocks that contain them.

There is one window per word, and most are unique. Shuffling them as Spark rows would move several times the size
of the corpus, so they are batched into compressed packets of thousands of records, at about nine bytes per record.

The algorithm is a tree aggregation followed by a reverse pass. In the upward pass, each group sums the counts of
equal keys, forwards one record per key, and defers the rest. In the downward pass, the totals of duplicate keys
are merged with the deferred records. Fan-in is bounded, so packets stay large regardless of corpus size, and even
a hot key that occurs in every document sends a group at most one record per upstream group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderloom.llm.corpus import split_into_blocks, total_text_bytes
from tenderloom.llm.hashing import mix64, run_offsets, segment_sums, to_signed, unsigned

RECORD_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("block", "<u8"),
        ("place", "<u8"),
        ("count", "<u8"),
        ("check", "<u4"),
    ]
)
"""Records are equal if ``key`` and ``check`` match. ``place`` is a caller-defined position within the block."""

_MEMBER_DTYPE = np.dtype([("doc_id", "<i8"), ("size", "<i8")])
_PACKETS_SCHEMA = "route long, kind int, payload binary"
# Packet kinds. A non-negative kind is the level at which the packet's records were deferred.
_MEMBERS, _MOVING = -2, -1


class Block(NamedTuple):
    """A batch of documents with their sizes and records."""

    doc_ids: np.ndarray
    sizes: np.ndarray
    records: np.ndarray


def make_records(
    keys: np.ndarray, positions: np.ndarray, checks: np.ndarray | int = 0
) -> np.ndarray:
    """Build one record per key, each with a count of 1."""
    records = np.zeros(len(keys), RECORD_DTYPE)
    records["key"], records["place"], records["check"], records["count"] = (
        keys,
        positions,
        checks,
        1,
    )
    return records


@dataclass(frozen=True)
class ShuffleLayout:
    """Partitioning settings. They never affect results.

    Each group holds the records for about ``block_bytes`` of text and has a fan-out of at most ``2 ** fan_bits``.
    The defaults need one shuffle per pass for up to 4 GB of text, two for up to 4 TB and three for up to 4 PB.
    """

    block_bytes: int = 4 << 20
    fan_bits: int = 10


class DistributedCounter:
    """Counts records across ``docs``. Call :meth:`send`, :meth:`resend` zero or more times, then :meth:`receive`."""

    def __init__(self, docs: DataFrame, layout: ShuffleLayout):
        self._layout = layout
        self._bits = max((total_text_bytes(docs) // layout.block_bytes).bit_length(), 1)
        self._levels = math.ceil(self._bits / layout.fan_bits)

    def send(
        self, docs: DataFrame, build_block: Callable[[pa.RecordBatch], Block]
    ) -> DataFrame:
        """Count the records that ``build_block`` produces for each block of ``docs`` and return the result packets."""

        def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_into_blocks(batches, self._layout.block_bytes):
                yield from self._leave(build_block(batch)).to_batches()

        # Sort so that a retried task builds the same blocks regardless of input row order.
        return self._count(
            docs.sortWithinPartitions("doc_id").mapInArrow(
                emit_packets, _PACKETS_SCHEMA
            )
        )

    def resend(
        self, results: DataFrame, derive_records: Callable[[Block], np.ndarray]
    ) -> DataFrame:
        """Count the records that ``derive_records`` builds from each block's duplicates and return the new results."""

        def emit_derived_packets(packets: pa.Table) -> pa.Table:
            block = _assemble_block(packets)
            return self._leave(block._replace(records=derive_records(block)))

        return self._count(
            results.groupBy("route").applyInArrow(emit_derived_packets, _PACKETS_SCHEMA)
        )

    @staticmethod
    def receive(
        results: DataFrame, finalize: Callable[[Block], dict], schema: str
    ) -> DataFrame:
        """Apply ``finalize`` to each block, passing its duplicate records sorted by ``place`` with total counts."""
        return results.groupBy("route").applyInArrow(
            lambda packets: pa.table(finalize(_assemble_block(packets))), schema
        )

    @staticmethod
    def found_repeats(results: DataFrame) -> bool:
        """Return whether any record occurred more than once."""
        return not results.filter(F.col("kind") == _MOVING).isEmpty()

    def _count(self, packets: DataFrame) -> DataFrame:
        intermediate_levels = range(1, self._levels)
        for level in intermediate_levels:
            packets = _apply_shuffle_step(packets, self._rise, level)
        packets = _apply_shuffle_step(packets, self._turn, self._levels)
        for level in reversed(intermediate_levels):
            packets = _apply_shuffle_step(packets, self._descend, level)
        return packets

    def _routes(self, records: np.ndarray, level: int) -> np.ndarray:
        """Return each record's shuffle key: its block id at level 0, with more bits from ``key`` at each level."""
        if level == 0:
            return records["block"].copy()
        full_mask = (1 << self._bits) - 1
        key_mask = (1 << min(level * self._layout.fan_bits, self._bits)) - 1
        return records["key"] & np.uint64(key_mask) | records["block"] & np.uint64(
            full_mask - key_mask
        )

    def _post(self, records: np.ndarray, level: int, kind: int = _MOVING) -> pa.Table:
        return _pack_records(records, self._routes(records, level), kind)

    def _leave(self, block: Block) -> pa.Table:
        block_id = mix64(unsigned(block.doc_ids[:1]))
        members = np.zeros(len(block.doc_ids), _MEMBER_DTYPE)
        members["doc_id"], members["size"], block.records["block"] = (
            block.doc_ids,
            block.sizes,
            block_id,
        )
        return pa.concat_tables(
            [
                _pack_records(members, block_id.repeat(len(members)), _MEMBERS),
                self._merge(block.records, 0),
            ]
        )

    def _merge(self, records: np.ndarray, level: int) -> pa.Table:
        records, offsets = _sort_into_runs(records)
        aggregated = records.take(offsets[:-1])
        aggregated["count"] = segment_sums(records["count"], offsets, np.uint64)
        deferred = records.take(np.delete(np.arange(len(records)), offsets[:-1]))
        return pa.concat_tables(
            [self._post(aggregated, level + 1), self._post(deferred, level, kind=level)]
        )

    def _rise(self, packets: pa.Table, level: int) -> pa.Table:
        return self._merge(_unpack_records(packets, _MOVING), level)

    def _turn(self, packets: pa.Table, level: int) -> pa.Table:
        records = _with_totals(_unpack_records(packets, _MOVING))
        return self._post(records.compress(records["count"] > 1), level - 1)

    def _descend(self, packets: pa.Table, level: int) -> pa.Table:
        return self._post(_merge_deferred_records(packets, level), level - 1)


def _apply_shuffle_step(
    packets: DataFrame, step: Callable[[pa.Table, int], pa.Table], level: int
) -> DataFrame:
    """Apply ``step`` to each route group. Packets for other levels pass through without being decompressed."""

    def process_group(group: pa.Table) -> pa.Table:
        passthrough = group.filter(
            ~np.isin(np.asarray(group["kind"]), [_MOVING, level])
        )
        output = step(group, level)
        return pa.concat_tables([output, passthrough.cast(output.schema)])

    return packets.groupBy("route").applyInArrow(process_group, _PACKETS_SCHEMA)


def _assemble_block(packets: pa.Table) -> Block:
    members = _unpack_records(packets, _MEMBERS, _MEMBER_DTYPE)
    records = _merge_deferred_records(packets, 0)
    return Block(
        members["doc_id"].copy(),
        members["size"].copy(),
        records.take(np.argsort(records["place"])),
    )


def _merge_deferred_records(packets: pa.Table, level: int) -> np.ndarray:
    deferred = _unpack_records(packets, level)
    deferred["count"] = 0
    return _with_totals(np.concatenate([_unpack_records(packets, _MOVING), deferred]))


def _with_totals(records: np.ndarray) -> np.ndarray:
    records, offsets = _sort_into_runs(records)
    records["count"] = np.repeat(
        segment_sums(records["count"], offsets, np.uint64), np.diff(offsets)
    )
    return records


def _sort_into_runs(records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort equal records into contiguous runs and return the sorted records and the run offsets."""
    records = records.take(np.argsort(records["key"]))
    offsets = run_offsets(records["key"], records["check"])
    if len(offsets) > len(run_offsets(records["key"])):
        records = records.take(np.lexsort((records["check"], records["key"])))
        offsets = run_offsets(records["key"], records["check"])
    return records, offsets


def _pack_records(records: np.ndarray, routes: np.ndarray, kind: int) -> pa.Table:
    """Serialize records into one packet per route, transposing the bytes so that constant ones compress away."""
    order = np.argsort(routes, kind="stable")
    offsets = run_offsets(routes := routes[order])
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = [
        compressor.compress(byte_matrix[start:end].T.copy())
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    kinds = np.full(len(payloads), kind, np.int32)
    return pa.table(
        {
            "route": to_signed(routes[offsets[:-1]]),
            "kind": kinds,
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_records(
    packets: pa.Table, kind: int, dtype: np.dtype = RECORD_DTYPE
) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    itemsize = dtype.itemsize
    payloads = packets["payload"].filter(pc.equal(packets["kind"], kind)).to_pylist()
    chunks = [
        np.frombuffer(decompressor.decompress(payload), np.uint8)
        .reshape(itemsize, -1)
        .T.ravel()
        for payload in payloads
    ]
    return np.concatenate([np.zeros(0, np.uint8), *chunks]).view(dtype)
