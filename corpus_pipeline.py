"""Pipeline from raw documents to training sequences: quality and toxicity filters, deduplication, packing.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` table.
The classifiers are trained on the labelled subset of their own input. Each text must fit in a task's memory.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfsmith.llm import queries
from shelfsmith.llm.quality import drop_low_quality, fit_quality
from shelfsmith.llm.simhash import drop_near_duplicates
from shelfsmith.llm.toxicity import drop_toxic, fit_toxicity
from shelfsmith.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality classifier, or all rows if there are no labels.

    Rows scoring exactly the threshold are kept. Null text is scored as empty, long text is not truncated,
    and duplicate rows get the same result. All columns are preserved, regardless of their names or nulls.
    """
    return drop_low_quality(
        docs, fit_quality(docs, queries.read_training_labels(spark, sf_dir, "quality"))
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the toxicity classifier, or all rows if there are no labels.

    Rows scoring exactly the threshold are dropped. Null text is scored as empty, long text is not truncated,
    and duplicate rows get the same result. All columns are preserved, regardless of their names or nulls.
    """
    return drop_toxic(
        docs, fit_toxicity(docs, queries.read_training_labels(spark, sf_dir, "toxic"))
    )


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one copy of the lowest-id row in each near-duplicate group.

    Null and empty texts form one group, long text is not truncated, and rows with a null id are kept. All
    columns are preserved, regardless of their names or nulls.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk with its position and token ids.

    Null text is treated as empty, and long text is chunked losslessly. Chunks of equal length are placed in
    document order. Rows with a null or duplicate id are packed too. Other columns are pruned.
    """
    return queries.packing_plan(docs, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_distinct),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet for the next."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
