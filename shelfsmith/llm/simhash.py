"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts are scanned once to compute their fingerprints. Fingerprints are deduplicated before the pair search,
so a group of exact duplicates costs the same as one document.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_list_array,
)
from shelfsmith.llm.byte_index import find_spanning_edges
from shelfsmith.llm.repeats import transform_duplicates
from shelfsmith.llm.tasks import map_text
from shelfsmith.llm.words import split_words
from shelfsmith.operators.components import connected_components
from shelfsmith.operators.joins import look_up_in_slices
from shelfsmith.sources.workspace import materialize

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Add a ``fingerprint`` column with the bits that are set in over half of a text's XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by single spaces. Every
    occurrence counts. A shorter text is a single shingle, and null text or text without words has fingerprint
    0. Long texts are not truncated, so each must fit in a task's memory. An existing ``fingerprint`` column is
    replaced, duplicate rows are kept, and empty input returns no rows.
    """
    return docs.withColumn(
        "fingerprint",
        map_text(lambda texts: _compute_fingerprints(texts, shingle_words), "long"),
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the lowest id in its component.

    Documents are connected, directly or transitively, by fingerprints within Hamming distance
    ``max_distance``. Null and empty texts therefore share a component. Rows with null or duplicate ids are
    grouped normally; a component with only null ids has a null ``component_id``. Long texts are not truncated,
    so each must fit in a task's memory. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"), "prints"
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest")),
        "distinct",
    )
    roots = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        roots, F.col("fingerprint") == F.col("node"), "left"
    ).select("fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root"))
    with_roots = materialize(with_roots, "rooted_prints")
    component_ids = with_roots.groupBy("root").agg(
        F.min("lowest").alias("component_id")
    )
    labels = look_up_in_slices(with_roots, component_ids, "root", "fingerprint").select(
        "fingerprint", "component_id"
    )
    return look_up_in_slices(fingerprints, labels, "fingerprint", "doc_id").select(
        "doc_id", *labels.columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, with all of its columns unchanged.

    Rows are dropped by id: different texts that share an id are all kept if that id is the lowest in any
    group, and texts with a null id are kept. Rows with the same id and text are deduplicated. Null, empty and
    very long texts are grouped as in ``near_duplicate_groups``. Other columns may have any name, and empty
    input returns no rows.
    """
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    flagged_ids = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("doc_id")
        .agg(is_canonical)
    )
    ids_to_drop = materialize(
        flagged_ids.filter(~F.col("leads")).select("doc_id"), "duplicates"
    )
    deduplicated = transform_duplicates(
        docs, ["doc_id"], lambda df: df.dropDuplicates(["doc_id", "text"])
    )
    return deduplicated.join(
        ids_to_drop, deduplicated["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, counts = split_words(pc.ascii_lower(texts.cast(pa.string())))
    buffer = pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b" ")[
        0
    ].as_py()
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    text_starts = lengths_to_offsets(counts)
    shingle_counts = np.maximum(counts - shingle_words + 1, counts > 0)
    text_idx = parent_indices(shingle_counts)
    first_word = concat_ranges(text_starts[:-1], shingle_counts)
    ends = (
        word_starts[np.minimum(first_word + shingle_words, text_starts[text_idx + 1])]
        - 1
    )
    bounds = zip(word_starts[first_word].tolist(), ends.tolist())
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(buffer[a:b], _SEED) for a, b in bounds),
        "<u8",
        len(first_word),
    )
    # Counting byte values takes an eighth of the passes that counting bits would.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
