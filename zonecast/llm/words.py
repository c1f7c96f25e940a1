"""Split a batch of texts into words and hash them, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from zonecast.llm.batches import unpack_binary

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
# UTF-8 lead bytes of the Unicode space, punctuation and symbol blocks, mapped to sequence length.
_PUNCTUATION_LEAD_BYTES = {0xC2: 2, 0xE2: 3}

# Words of up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordHashes(NamedTuple):
    """A flat array of 64-bit word hashes, with the offset of each text's first word."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of the text at `text_index`."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ chunk)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def _words(data: bytes, offsets: np.ndarray, word_mask: np.ndarray) -> WordHashes:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return WordHashes(
        _hash_byte_ranges(data, starts, lengths), np.searchsorted(starts, offsets)
    )


def hash_whitespace_words(texts: pa.Array | pa.ChunkedArray) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    byte_array, offsets = unpack_binary(pc.ascii_lower(texts))
    data = byte_array.tobytes()
    return _words(data, offsets, np.frombuffer(data.translate(_NOT_SPACE), bool))


def hash_alphanumeric_words(texts: pa.Array | pa.ChunkedArray) -> WordHashes:
    """Hash each run of letters and digits, ignoring case and punctuation."""
    byte_array, offsets = unpack_binary(pc.utf8_lower(texts))
    data = byte_array.tobytes()
    word_mask = np.frombuffer(data.translate(_ALPHANUMERIC), bool).copy()
    for lead_byte, length in _PUNCTUATION_LEAD_BYTES.items():
        word_mask[
            np.flatnonzero(byte_array == lead_byte)[:, None] + np.arange(length)
        ] = False
    return _words(data, offsets, word_mask)
