"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library.

In DataFrames, a sequence's ids are stored as one binary value of little-endian unsigned 32-bit integers.
Spark copies binary values as a block, whereas it processes arrays element by element. Decode them with
``np.frombuffer(ids, ID_TYPE)``.
"""

import re
import string
from itertools import product

import numpy as np
import pyarrow as pa
import tokenizers

from shelfsmith.llm.arrays import (
    from_binary,
    from_list_array,
    lengths_to_offsets,
    index_in,
    row_sums,
    to_binary,
)
from shelfsmith.llm.tasks import MB
from shelfsmith.llm.words import split_words

ID_TYPE = np.dtype("<u4")
_MEMORY_BYTES = 32 * MB
_WHITESPACE_PROBE = " It's one\ttest,  of 12\r\nlines and  spaces .\n\nThe end "
# A plain word is a run of Latin letters, optionally followed by punctuation other than apostrophes.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "")
_PLAIN_WORD = re.compile(f"([{_LETTERS}]*)([{re.escape(_PUNCTUATION)}]*)")


class Tokenizer:
    """Encodes whole texts without adding special tokens, truncating or padding.

    Use ``by_words`` for tokenizers that discard whitespace and tokenize each word independently. A text's ids
    are then the concatenation of its words' ids, so each distinct word is encoded once and cached, which is
    several times faster. Executors do not need access to the tokenizer file.
    """

    def __init__(self, path: str, by_words: bool = False) -> None:
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._by_words = by_words
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        if by_words and self._call(_WHITESPACE_PROBE) != sum(
            map(self._call, _WHITESPACE_PROBE.split()), []
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        self._spelling = self._plain_spelling() if by_words else None

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``eos_id`` after each text, and the sequence lengths."""
        if self._by_words:
            words, counts = split_words(texts.cast(pa.string()))
            dict_array = words.dictionary_encode()
            data, sizes = from_binary(
                self._recall(dict_array.dictionary).take(dict_array.indices)
            )
            ids = data.view(ID_TYPE)
            lengths = row_sums(sizes, counts) // ID_TYPE.itemsize
        else:
            rows = [np.array(self._call(text), ID_TYPE) for text in texts.to_pylist()]
            ids = np.concatenate(rows)
            lengths = np.array([len(row) for row in rows])
        return np.insert(ids, lengths_to_offsets(lengths)[1:], eos_id), lengths + 1

    def _call(self, text: str) -> list[int]:
        return self._library.encode(text, add_special_tokens=False).ids

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words in the cache, encoding and caching any misses."""
        word_indices = index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        encoded = self._encode_words(
            new_words.to_numpy(zero_copy_only=False).tolist(), self._spelling
        )
        new_ids, lengths = from_list_array(pa.array(encoded, pa.list_(pa.uint32())))
        self._ids = pa.concat_arrays(
            [self._ids, to_binary(new_ids.to_numpy().astype(ID_TYPE), lengths)]
        )
        ids = self._ids.take(cache_indices)
        while self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            # Evict the newest entries, since common words tend to be cached first.
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        return ids

    def _encode_words(
        self, words: list[str], char_map: dict[int, str] | None
    ) -> list[list[int]]:
        """Encode words. With a ``char_map``, plain words bypass the expensive normalizer and pre-tokenizer."""
        tokenize = self._library.model.tokenize
        encoded = []
        for word in words:
            if plain_match := char_map and _PLAIN_WORD.fullmatch(word):
                runs = filter(None, plain_match.groups())
                encoded.append(
                    [
                        token.id
                        for run in runs
                        for token in tokenize(run.translate(char_map))
                    ]
                )
            else:
                encoded.append(self._call(word))
        return encoded

    def _plain_spelling(self) -> dict[int, str] | None:
        """Build a translation table from each plain-word character to its normalized, pre-tokenized form.

        Return None unless the table reproduces the library's ids for every pair of characters that can be
        adjacent in a plain word.
        """
        normalizer = self._library.normalizer
        pre_tokenizer = self._library.pre_tokenizer
        added_tokens = (
            token.content for token in self._library.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or any(map(_PLAIN_WORD.fullmatch, added_tokens))
        ):
            return None
        char_map = {
            ord(char): "".join(
                part
                for part, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(char)
                )
            )
            for char in _LETTERS + _PUNCTUATION
        }
        probes = [
            "".join(map("".join, product(charset, charset)))
            for charset in (_LETTERS, _PUNCTUATION)
        ]
        probes += map("".join, product(_LETTERS, _PUNCTUATION))
        return (
            char_map
            if self._encode_words(probes, char_map) == self._encode_words(probes, None)
            else None
        )
