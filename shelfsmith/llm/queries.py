"""Predefined ``(spark, data_dir)`` queries that each run one operator on a full table and summarize the result.

The data directory contains the ``documents``, ``labels`` and ``embeddings`` Parquet tables. Vocabulary files
are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsmith.llm import bm25, byte_bpe, quality, toxicity
from shelfsmith.llm.language_model import fit_and_score
from shelfsmith.llm.neighbours import build_forests, nearest_neighbours
from shelfsmith.llm.packing import pack_documents
from shelfsmith.llm.records import read_records, write_records
from shelfsmith.llm.sharding import assign_shards
from shelfsmith.llm.simhash import near_duplicate_groups
from shelfsmith.llm.tokenizer import ID_TYPE, Tokenizer
from shelfsmith.sources.files import ProcessTempDir
from shelfsmith.sources.workspace import get_shared_root

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
SEQUENCE_TOKENS = 4096
PACKING_END_ID = 1
RECORD_END_ID = 2
NUM_SHARDS = 16
# Rows whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 20

# SQL equivalent of ``bm25_best_documents`` (DuckDB dialect).
BM25_BEST_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(lower(coalesce(text, '')),
                              '[0-9a-z\x{C0}-\x{1FFF}\x{2070}-\x{2FFF}\x{3040}-\x{10FFFF}]+') AS terms,
           1 - 0.75 + 0.75 * len(terms)::DOUBLE / avg(len(terms)) OVER () AS norm, count(*) OVER () AS n
    FROM documents
), postings AS (
    SELECT doc_id, term, norm, n, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT doc_id, norm, n, unnest(terms) AS term FROM texts)
    GROUP BY doc_id, term, norm, n
), shares AS (
    SELECT doc_id, term, ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * norm) AS share
    FROM postings
), scores AS (
    SELECT asked.doc_id AS query_id, found.doc_id, sum(ceil(found.share * 2 ** 32)) / 2 ** 32 AS score
    FROM shares asked JOIN shares found USING (term)
    WHERE asked.doc_id % 20 = 0
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of ``labels``, excluding the 20% of documents held out for classifier evaluation."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))


def load_word_tokenizer() -> Tokenizer:
    """Load the lowercase tokenizer with end-of-word markers used for records and packed sequences."""
    return Tokenizer(_vocabulary_path("word_bpe_49k.json"), by_words=True)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(toxicity.score_toxicity(docs, model), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(quality.score_quality(docs, model), quality.THRESHOLD)


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.from_file(
        _vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return byte_bpe.round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def bm25_best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using the full text of every 20th document as a query."""
    docs = read_table(spark, data_dir, "documents")
    query_docs = docs.filter(F.col("doc_id") % QUERY_STRIDE == 0)
    queries = query_docs.select(F.col("doc_id").alias("query_id"), "text")
    return bm25.search(bm25.build_index(docs), queries, k=10)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id among its near duplicates."""
    groups_df = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with shards balanced by row count and stratified by source."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    digest_cols = (F.length(text_bytes).cast("long") + 1).alias("size"), F.crc32(
        text_bytes
    ).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", *digest_cols
    )
    return assign_shards(docs, NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with suffix tree and unigram models trained on six sevenths of the corpus."""
    held_out = _fold(7) == 2
    return fit_and_score(
        read_table(spark, data_dir, "documents"), learn_from=~held_out
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(build_forests(embeddings), queries, k=20)


def token_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back token records, returning each document's stream offset, token count and checksum."""
    records_dir = ProcessTempDir(spark, get_shared_root(spark), "token_records")
    write_records(
        read_table(spark, data_dir, "documents"),
        records_dir.path,
        load_word_tokenizer(),
        RECORD_END_ID,
    )
    records_dir.remove_at_exit()
    return read_records(spark, records_dir.path).select(
        "doc_id",
        "start",
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece in the packed training sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Pack documents and return each piece's position, token id checksum and, optionally, token ids."""
    pieces_df, placements_df = pack_documents(
        docs, load_word_tokenizer(), PACKING_END_ID, SEQUENCE_TOKENS
    )
    plan_df = pieces_df.withColumn("ids_crc32", F.crc32("ids")).join(
        placements_df, "piece_id"
    )
    columns = [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    return plan_df.select([*columns, "ids"] if with_ids else columns)


def _vocabulary_path(filename: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _is_held_out() -> Column:
    return _fold(5) == 0


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
