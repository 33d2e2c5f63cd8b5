"""A counting quotient filter, built and read in bulk.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count" (2017). The high bits of a fingerprint
(the quotient) index its home slot, and only the remainder is stored. Remainders with the same quotient form a sorted
run, which starts at the home slot unless shifted right by earlier runs. A count above one is stored in the slot after
its remainder.
"""

import struct
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_HEADER_FORMAT = "<BBq"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_LOAD_FACTOR = 0.95


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of ``bits``-bit fingerprints. All bits are retained, so filters of any size merge losslessly."""

    bits: int
    remainder_bits: int
    slots: np.ndarray
    # Per-slot flags, in order: is a run's home slot, ends a run, is in use, holds a count.
    occupied: np.ndarray
    run_ends: np.ndarray
    used: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int
    ) -> "QuotientFilter":
        """Build a filter from a non-empty sorted array of fingerprints and their counts, summing duplicates' counts."""
        unique_idx = np.flatnonzero(
            np.concatenate([[True], fingerprints[1:] != fingerprints[:-1]])
        )
        fingerprints = fingerprints[unique_idx]
        counts = np.add.reduceat(counts, unique_idx)
        has_counter = counts > 1
        widths = 1 + has_counter
        quotient_bits = min(bits, int(widths.sum() / _LOAD_FACTOR).bit_length())
        remainder_bits = bits - quotient_bits
        quotients = (fingerprints >> remainder_bits).astype(np.int64)
        offsets = np.cumsum(widths) - widths
        positions = offsets + np.maximum.accumulate(quotients - offsets)

        num_slots = max(1 << quotient_bits, positions[-1] + 2)
        slots = np.zeros(num_slots, "<u8")
        occupied, run_ends, used, counters = np.zeros((4, num_slots), bool)
        slots[positions] = fingerprints & np.uint64((1 << remainder_bits) - 1)
        slots[positions[has_counter] + 1] = counts[has_counter]
        occupied[quotients] = True
        run_ends[(positions + has_counter)[np.diff(quotients, append=-1) != 0]] = True
        used[positions] = used[positions + has_counter] = True
        counters[positions[has_counter] + 1] = True
        return cls(bits, remainder_bits, slots, occupied, run_ends, used, counters)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted fingerprints and their counts. The n-th run belongs to the n-th occupied home slot."""
        positions = np.flatnonzero(self.used & ~self.counters)
        quotients = np.flatnonzero(self.occupied)[
            np.searchsorted(np.flatnonzero(self.run_ends), positions)
        ]
        counts = np.where(
            self.counters[positions + 1], self.slots[positions + 1], 1
        ).astype(np.int64)
        return (
            quotients.astype(np.uint64) << self.remainder_bits | self.slots[positions],
            counts,
        )

    @classmethod
    def merge(cls, filters: Sequence["QuotientFilter"]) -> "QuotientFilter":
        """Merge filters into one. Each filter's items are already sorted, so the stable sort only has to merge them."""
        fingerprints, counts = map(np.concatenate, zip(*(qf.items() for qf in filters)))
        order = np.argsort(fingerprints, kind="stable")
        return cls.of(fingerprints[order], counts[order], filters[0].bits)

    def to_bytes(self) -> bytes:
        """Serialize the filter, omitting unused slots."""
        flags = np.packbits([self.occupied, self.run_ends, self.used, self.counters])
        header = struct.pack(
            _HEADER_FORMAT, self.bits, self.remainder_bits, len(self.slots)
        )
        return header + flags.tobytes() + self.slots[self.used].tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "QuotientFilter":
        """Deserialize a filter written by ``to_bytes``."""
        bits, remainder_bits, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        flags = np.frombuffer(data, np.uint8, (num_slots + 1) // 2, _HEADER_SIZE)
        occupied, run_ends, used, counters = (
            np.unpackbits(flags, count=4 * num_slots).view(bool).reshape(4, num_slots)
        )
        slots = np.zeros(num_slots, "<u8")
        slots[used] = np.frombuffer(data, "<u8", offset=_HEADER_SIZE + len(flags))
        return cls(bits, remainder_bits, slots, occupied, run_ends, used, counters)
