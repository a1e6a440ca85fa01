"""Helpers for tokenizers that treat each word alone."""

from __future__ import annotations

from sys import getsizeof

from tokenizers.pre_tokenizers import ByteLevel

#: Longer words are worked out each time.
_LONGEST = 256
#: A dictionary's own bytes for one entry, about.
_ENTRY = 100


class Irregular(Exception):
    """A piece of text that isn't one word after one space."""


class WordMemory(dict):
    """Remembers the value of each word in a bounded number of bytes.

    Once `most_bytes` are held, they become the older half and those not asked
    for again are dropped the next time, so twice that is the most ever held.
    """

    def __init__(self, work, most_bytes: int = 60_000_000) -> None:
        super().__init__()
        self.work, self.most_bytes, self.held, self.older = work, most_bytes, 0, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.work(word)
        if len(word) <= _LONGEST:
            if self.held >= self.most_bytes:
                self.older, self.held = dict(self), 0
                self.clear()
            self.held += getsizeof(word) + getsizeof(value) + _ENTRY
            self[word] = value
        return value


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary, as the library maps it."""
    leads = [*range(0x80), *range(0x80, 0x800, 0x40), 0x800, *range(0x1000, 0xE000, 0x1000), 0xE000, 0xF000, *range(0x10000, 0x110000, 0x10000)]
    every = "".join(map(chr, [*leads, *range(0x80, 0xC0)]))  # each first byte of UTF-8, and each later one
    mapped = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(every)
    return dict(zip(every.encode(), "".join(part for part, _ in mapped)))
