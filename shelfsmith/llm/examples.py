"""Draw a bounded sample of labelled texts for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsmith.llm.arrays import lengths_to_offsets
from shelfsmith.llm.tasks import text_or_empty
from shelfsmith.sources.workspace import materialize

_MAX_TEXT_FRACTION = 1 / 16


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample untruncated texts with their ``label``, up to ``max_rows`` rows and ``max_bytes`` in total.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Other labels, null ids and ids with conflicting
    labels are ignored, and repeated ids are deduplicated. Sampling is by a hash of the id, so it does not
    depend on row order or partitioning. Texts larger than a sixteenth of ``max_bytes`` are excluded, since
    a few of them would fill the sample.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("label").cast("int"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "label", F.xxhash64("doc_id").alias("lot"))
        .orderBy("lot")
        .limit(max_rows)
    )
    examples = materialize(
        docs.select("doc_id", text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.octet_length("text") <= max_bytes * _MAX_TEXT_FRACTION)
        .groupBy("lot", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("size", F.octet_length("text")),
        "examples",
    )
    sizes = examples.select("lot", "size").toArrow().sort_by("lot")
    overflow_hashes = sizes["lot"].to_numpy()[
        lengths_to_offsets(sizes["size"].to_numpy())[1:] > max_bytes
    ]
    capped_examples = (
        examples.filter(F.col("lot") < int(overflow_hashes[0]))
        if len(overflow_hashes)
        else examples
    )
    return capped_examples.select("text", "label")
