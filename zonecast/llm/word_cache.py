"""Byte-level BPE for batches of texts, with a per-task cache of encoded words.

The byte-level split pattern always starts a pre-token at a space followed by non-whitespace, and
text on one side of that boundary never affects the pre-tokens on the other. Texts can therefore be
split there into words that are encoded independently. The same holds for the boundary between a
letter and a punctuation mark.
"""

import itertools
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from zonecast.llm.batches import lengths_to_offsets, pack_binary, unpack_binary

# The cache is cleared once its words and token IDs exceed this many bytes.
_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 8192
_WORDS_PER_STRING = 256
# Bytes that cannot start a whitespace character in UTF-8.
_BEGINS_WORD = np.array(
    [byte > 32 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])

IDS_ARROW_TYPE = pa.list_(pa.int32())
WordEncoder = Callable[[pa.StringArray], pa.ListArray]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def find_word_offsets(
    data: np.ndarray, text_offsets: np.ndarray, finely: bool = False
) -> np.ndarray:
    """Return byte offsets where concatenated texts can be split, including text starts and the end.

    With `finely`, also split punctuation from the preceding word, which gives fewer distinct words.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_BEGINS_WORD[data[spaces + 1]]]] = True
    # A trailing space does not start a word, since the next byte belongs to the next text.
    is_boundary[text_offsets[1:] - 1] = False
    if finely:
        punctuation = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_PUNCTUATION), bool)
        )
        is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _join_adjacent_words(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """Concatenate adjacent words wherever the pre-token boundary between them is preserved."""
    starts = offsets[:-1]
    can_join = (data[starts] == ord(" ")) & (np.diff(offsets) > 1)
    can_join &= _BEGINS_WORD[data.take(starts + 1, mode="clip")]
    can_join[::_WORDS_PER_STRING] = False
    return (
        pack_binary(data, np.append(starts[~can_join], len(data)))
        .cast(pa.string())
        .to_pylist()
    )


class WordCache:
    """Encodes texts from cached per-word token IDs, calling the encoder only on cache misses."""

    def __init__(self, encode_words: WordEncoder):
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array([], IDS_ARROW_TYPE)

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache the new entries in `words`, which must start with the cached words."""
        ids = [self._ids]
        for start in range(len(self._words), len(words), _WORDS_PER_CALL):
            ids.append(
                self._encode_words(
                    words[start : start + _WORDS_PER_CALL].cast(pa.string())
                )
            )
        self._words, self._ids = words, pa.concat_arrays(ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token IDs of each non-null text."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        data, text_offsets = unpack_binary(texts)
        boundaries = find_word_offsets(data, text_offsets, finely=True)
        n_cached = len(self._words)
        words = pa.concat_arrays(
            [self._words, pack_binary(data, boundaries)]
        ).dictionary_encode()
        self._learn(words.dictionary)
        ids = self._ids.take(words.indices[n_cached:])
        offsets = ids.offsets.take(np.searchsorted(boundaries, text_offsets))
        return pa.ListArray.from_arrays(offsets, ids.values)


def load_encoder_factory(path: str) -> Callable[[], WordCache]:
    """Load a byte-level BPE `tokenizers` file and return a factory for per-task encoders.

    The file contents are serialized in the task closure. Special tokens are encoded as plain text.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    parsed = Tokenizer.from_str(tokenizer_json)
    pre_tokenizer = parsed.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    if not is_byte_level or pre_tokenizer.add_prefix_space or parsed.normalizer:
        raise ValueError(f"{path} is not a plain byte-level tokenizer")

    def build_encoder() -> WordCache:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # The vocabulary represents each byte as one character, so lengths are in bytes.
        vocabulary = tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

        def encode_words(words: pa.StringArray) -> pa.ListArray:
            data, offsets = unpack_binary(words)
            texts = _join_adjacent_words(data, offsets)
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ids = np.fromiter(
                itertools.chain.from_iterable(enc.ids for enc in encodings), np.int32
            )
            bounds = np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)

        return WordCache(encode_words)

    return build_encoder
