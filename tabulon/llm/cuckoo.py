"""An exact index of live digests behind a cuckoo filter, with insertion and deletion."""

from __future__ import annotations

from array import array

SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each has two possible buckets.

    ``insert`` answers False when no free slot is found after ``MAX_MOVES`` moves. The filter
    has then lost one fingerprint and must be rebuilt larger from the stored keys.
    """

    def __init__(self, capacity: int):
        self.buckets = 1 << max(4, (int(capacity / (0.9 * SLOTS))).bit_length())
        self.slots = array("H", bytes(2 * SLOTS * self.buckets))
        self._turn = 0

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") % self.buckets
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ ((mark * 0x5BD1E995) >> 7) % self.buckets

    def _put(self, bucket: int, mark: int) -> bool:
        for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if not self.slots[at]:
                self.slots[at] = mark
                return True
        return False

    def may_contain(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        slots = self.slots
        return mark in slots[a * SLOTS : a * SLOTS + SLOTS] or mark in slots[b * SLOTS : b * SLOTS + SLOTS]

    def insert(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        if self._put(a, mark) or self._put(b, mark):
            return True
        bucket = b
        for _ in range(MAX_MOVES):
            self._turn += 1
            at = bucket * SLOTS + self._turn % SLOTS
            mark, self.slots[at] = self.slots[at], mark
            bucket = self._other(bucket, mark)
            if self._put(bucket, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Free one slot that holds the digest's fingerprint; the digest must have been inserted."""
        mark, a, b = self._places(digest)
        for bucket in (a, b):
            for at in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.slots[at] == mark:
                    self.slots[at] = 0
                    return


class DigestIndex:
    """Live digests with a value each: the filter answers first, stored content confirms.

    Content lies in buckets by digest prefix. A digest the filter has not seen is new without
    any look at the content; a filter hit is checked against the one bucket that could hold it,
    so false positives of the filter never merge different texts.
    """

    def __init__(self, capacity: int = 1024):
        self.filter = CuckooFilter(capacity)
        self.content: dict[bytes, dict[bytes, tuple]] = {}
        self.size = 0
        self.resizes = 0

    def get(self, digest: bytes) -> tuple | None:
        if not self.filter.may_contain(digest):
            return None
        return self.content.get(digest[:2], {}).get(digest)

    def put(self, digest: bytes, value: tuple) -> None:
        """Insert the digest, or replace its value if it is live already."""
        known = self.get(digest) is not None
        self.content.setdefault(digest[:2], {})[digest] = value
        if not known:
            self.size += 1
            if not self.filter.insert(digest):
                self._resize()

    def delete(self, digest: bytes) -> bool:
        """Remove a live digest; False if it is not live."""
        if self.get(digest) is None:
            return False
        del self.content[digest[:2]][digest]
        self.filter.delete(digest)
        self.size -= 1
        return True

    def items(self):
        for bucket in self.content.values():
            yield from bucket.items()

    def _resize(self) -> None:
        """Build a filter of at least twice the size from the stored keys."""
        capacity = self.size
        while True:
            capacity *= 2
            self.resizes += 1
            self.filter = CuckooFilter(capacity)
            if all(self.filter.insert(digest) for digest, _ in self.items()):
                return
