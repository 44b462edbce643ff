"""64-bit hashes of the words of a text, computed over whole byte arrays with NumPy."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes hashed at once; longer texts are cut between words, so memory stays bounded.
PIECE = 1 << 21

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_table(separators: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z in lower case, every separator as byte 0.

    A zero byte that isn't a separator becomes 255, which UTF-8 never has.
    """
    return bytes(0 if c in separators else _LOWER.get(c, c) or 255 for c in range(256))


#: Words end at white space.
SPACED = byte_table(b" \t\n\x0b\x0c\r")
#: Words are runs of letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(c for c in range(128) if not chr(c).isalnum()))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value for each byte, the powers of an odd base, and their inverses mod 2**64."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    base = 0xD1342543DE82EF95
    up = np.full(PIECE + 1, base, np.uint64)
    down = np.full(PIECE + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(text: str | None, table: bytes = SPACED) -> np.ndarray:
    """One hash for each word, in order.

    The hash of a word is a polynomial of its bytes. One running sum over the
    text gives all of them: the difference between a word's end and start,
    divided by the power at its start.
    """
    data = (text or "").encode("utf-8", "surrogatepass").translate(table)
    if len(data) <= PIECE:
        return _hashes(data)
    parts, start = [], 0
    while start < len(data):
        if data[start] == 0:
            start += 1
            continue
        end = start + PIECE if start + PIECE < len(data) else len(data)
        if end < len(data):
            end = data.rfind(0, start, end)
        if end < 0:  # one word longer than a piece
            end = data.find(0, start) if data.find(0, start) > 0 else len(data)
            slices = [_hashes(data[i : min(i + PIECE, end)])[0] for i in range(start, end, PIECE)]
            parts.append(mixed(np.array([len(slices)], np.uint64) + np.bitwise_xor.reduce(
                mixed(np.array(slices) + np.arange(len(slices), dtype=np.uint64)))))
        else:
            parts.append(_hashes(data[start:end]))
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def _hashes(data: bytes) -> np.ndarray:
    values, up, down = _powers()
    letters = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff((letters != 0).view(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(values[letters] * up[: len(letters)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])
