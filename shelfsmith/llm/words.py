"""Splitting many texts at once into words or search terms, inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfsmith.llm.arrays import (
    from_binary,
    from_list_array,
    lengths_to_offsets,
    row_sums,
    to_binary,
)

# Spaces, punctuation and signs of the Latin-1, General Punctuation and CJK Symbols blocks.
_UNICODE_SEPARATORS = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()


class Tokens(NamedTuple):
    """Texts of ``counts`` tokens each, as ``codes`` that point to distinct ``spellings`` and ``hashes``."""

    spellings: pa.Array
    hashes: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def with_ends(self) -> "Tokens":
        """The same texts, each followed by an end token. That is the empty word, which no text holds."""
        end = pa.array([""], self.spellings.type)
        return Tokens(
            pa.concat_arrays([self.spellings, end]),
            np.append(self.hashes, _hashes(end)),
            np.insert(
                self.codes, lengths_to_offsets(self.counts)[1:], len(self.hashes)
            ),
            self.counts + 1,
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All runs of characters other than ASCII white space, and their number in each text."""
    parts, lengths = from_list_array(pc.ascii_split_whitespace(texts))
    filled = pc.binary_length(parts).to_numpy() > 0
    return parts.filter(filled), row_sums(filled, lengths)


def word_tokens(texts: pa.Array) -> Tokens:
    """Words with their punctuation, and with A to Z in lower case."""
    words, counts = split_words(pc.ascii_lower(texts))
    coded = words.dictionary_encode()
    return Tokens(
        coded.dictionary, _hashes(coded.dictionary), coded.indices.to_numpy(), counts
    )


def term_tokens(texts: pa.Array) -> Tokens:
    """Terms: what stands between white space and punctuation, in lower case."""
    data, lengths = from_binary(
        pc.replace_substring_regex(texts, _UNICODE_SEPARATORS, " ")
    )
    spaced = np.frombuffer(data.tobytes().translate(_TERM_BYTES), np.uint8)
    terms, counts = split_words(to_binary(spaced, lengths).view(pa.string()))
    coded = terms.dictionary_encode()
    folded = pc.utf8_lower(coded.dictionary).dictionary_encode()
    codes = folded.indices.take(coded.indices).to_numpy()
    return Tokens(folded.dictionary, _hashes(folded.dictionary), codes, counts)


def _hashes(words: pa.Array) -> np.ndarray:
    spelled = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(words)
    ).view(np.int64)
