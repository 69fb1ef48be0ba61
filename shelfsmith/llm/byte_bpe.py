"""Byte-level BPE encoding and decoding with a ranked vocabulary, as in ``.tiktoken`` files.

Both directions run in the scan tasks, without a shuffle. Within a chunk of texts, a task encodes each
distinct piece once and reuses its token ids for every occurrence.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import (
    from_binary,
    from_list_array,
    row_sums,
    slice_by_size,
    to_binary,
    to_list_array,
)
from shelfsmith.llm.merging import BpeMerger
from shelfsmith.llm.split_pattern import pin_unicode_classes
from shelfsmith.llm.tasks import MB, map_text, broadcast_object

# The GPT-2 pre-tokenization pattern, which splits text into pieces that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_TEXT_AT_ONCE, _IDS_AT_ONCE = 3 * MB, 1_000_000


class Vocabulary:
    """BPE token ranks and a pre-tokenization pattern. The pattern must not have capturing groups."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        self.merger = BpeMerger(ranks)
        self.pattern = regex.compile(pin_unicode_classes(pattern))
        if self.pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs access to it."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def to_ids(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        matches = pa.array(
            map(self.pattern.findall, texts.to_pylist()), pa.list_(pa.binary())
        )
        pieces, counts = from_list_array(matches)
        dict_encoded = pieces.dictionary_encode()
        ids, lengths = from_list_array(
            self.merger.encode(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return to_list_array(ids, row_sums(lengths, counts))

    def to_bytes(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        ids, counts = from_list_array(id_lists)
        data, lengths = from_binary(self.merger.tokens.take(ids).fill_null(b""))
        return to_binary(data, row_sums(lengths, counts))


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each row's text into an ``ids`` column, replacing any existing column of that name.

    Null or empty text produces no ids. Long texts are not truncated and must fit in task memory. Special
    tokens are treated as ordinary text. Among equal pairs, the leftmost is merged first. Other columns may
    be null, duplicate rows are preserved, and empty input produces an empty result.
    """
    broadcast_vocab = broadcast_object(docs.sparkSession, vocabulary)
    ids = map_text(
        lambda texts: broadcast_vocab.value.to_ids(texts), "array<int>", _TEXT_AT_ONCE
    )
    return docs.withColumn("ids", ids)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing column of that name.

    The result is binary because a truncated sequence can end mid-character. A null list or id produces no
    bytes, and long lists are decoded in full. An out-of-vocabulary id raises an error. Duplicate rows are
    preserved, and empty input produces an empty result.
    """
    broadcast_vocab = broadcast_object(df.sparkSession, vocabulary)

    def to_bytes(id_lists: pa.Array) -> pa.Array:
        chunks = slice_by_size(from_list_array(id_lists)[1], _IDS_AT_ONCE)
        return pa.concat_arrays(
            [broadcast_vocab.value.to_bytes(id_lists[chunk]) for chunk in chunks]
        )

    return df.withColumn("decoded", F.arrow_udf(to_bytes, "binary")("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    broadcast_vocab = broadcast_object(docs.sparkSession, vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.to_ids(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_vocab.value.to_bytes(ids)], ["ids", "decoded"]
        )

    result = docs.withColumn(
        "ids",
        map_text(encode_and_decode, "ids array<int>, decoded binary", _TEXT_AT_ONCE),
    )
    return result.withColumns({name: F.col("ids")[name] for name in ("ids", "decoded")})
