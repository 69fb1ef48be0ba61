"""Test data and helpers for the corpus operators. All data is synthetic."""

import os
import random
import re

import numpy as np
import tokenizers
from pyspark.sql import functions as F

from tests.support.tables import create_df

_SYLLABLES = "ka lo mi ne ru sa ti vo é ßu".split()
_WORDS = [
    "".join(random.Random(n).choices(_SYLLABLES, k=1 + n % 4)) for n in range(600)
]
_TERM = re.compile("[0-9A-Za-z\xc0-\u1fff\u2070-\u2fff\u3040-\U0010ffff]+")
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "score ids decoded shard slot fingerprint key row copy lot label route piece size a.b".split()


def generate_text(rng, num_words):
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    words = rng.choices(_WORDS, [1 / (3 + n) for n in range(len(_WORDS))], k=num_words)
    sentences = (
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).strip()


def generate_corpus(seed, num_docs, most_words=120):
    """Generate ``(doc_id, text)`` rows of synthetic prose."""
    rng = random.Random(seed)
    return [
        (100 + i, generate_text(rng, rng.randint(1, most_words)))
        for i in range(num_docs)
    ]


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "The same few words, twice over"),
    (5, "The same few words, twice over"),
    (5, "The same few words, twice over"),
    (None, "A text without an id"),
    (6, generate_text(random.Random(0), 30_000)),
    (7, "ÉCOLE été J̌ ΟΔΟΣ 日本語　“it's”\xa0😀\x00 <|endoftext|> 1,024 x\x1cy"),
    (-8, "ab" * 3000 + " " * 2000 + "!"),
    (2**40, "one"),
]


def documents(spark, rows):
    """Create a multi-partition DataFrame of ``(doc_id, text)`` rows, plus columns with conflicting names."""
    df = create_df(spark, "doc_id bigint, text string", rows).repartition(3)
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS),
        F.lit(None).cast("string").alias("source"),
    )


def create_labels_df(spark, rows):
    """Create a DataFrame of ``(doc_id, label)`` rows."""
    return create_df(spark, "doc_id bigint, label int", rows)


def reference_words(text):
    """Split text on ASCII whitespace into byte strings, lowercasing only A to Z."""
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def reference_terms(text):
    """Split text on whitespace and punctuation into lowercase terms."""
    return ["".join(map(str.lower, term)) for term in _TERM.findall(text or "")]


def vocabulary_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, eos_id, filename="word_bpe_49k.json"):
    """Encode each full text with the tokenizers library and append ``eos_id``."""
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()
