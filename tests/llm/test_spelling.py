import random
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfsmith.llm import count_trie, spelling
from shelfsmith.llm.count_trie import CountTrie, EncodedWords, WordTrie
from shelfsmith.llm.spelling import count_words, group_variants, extract_words
from tests.llm.plain_spelling import (
    find_edit_neighbours,
    reference_letter_runs,
    reference_variants,
)
from tests.llm.support import EDGE_CASE_ROWS, generate_corpus, documents
from tests.support.compare import assert_same_rows
from tests.support.tables import create_df

# "a", "A" and "á" share a letter group, and the last code point does not fit in 16 bits.
LETTERS = "aAábc😀"
CONFLICTING_COLUMNS = "form root lot shard other best n_near a.b".split()


def create_counts_df(spark, counts):
    counts = create_df(spark, "word string, n bigint", counts).repartition(3)
    return counts.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def build_spellings(words):
    return EncodedWords(pa.array(words, pa.string()))


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text(LETTERS, max_size=5), unique=True, max_size=40),
    st.sampled_from([1, 1000]),
)
def test_trie_finds_each_pair_at_edit_distance_one_exactly_once(words, batch_size):
    actual = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(count_trie, "_PATHS_AT_ONCE", 8 * batch_size)
        patch.setattr(count_trie, "_ITEMS_AT_ONCE", batch_size)
        for query_ids, match_ids, is_mutual in WordTrie(build_spellings(words)).near(
            build_spellings(words)
        ):
            actual += [
                *zip(query_ids, match_ids),
                *zip(match_ids[~is_mutual], query_ids[~is_mutual]),
            ]
    expected = [
        (left, right)
        for left, right in permutations(words, 2)
        if edit_distance(left, right) == 1
    ]
    assert sorted((words[left], words[right]) for left, right in actual) == sorted(
        expected
    )
    assert sorted(expected) == sorted(
        (left, right)
        for left, neighbours in find_edit_neighbours(words).items()
        for right in neighbours
    )


def test_search_allows_at_most_one_surplus_then_one_deficit():
    vocabulary = ["bbc", "abbc", "bbcd", "abc", "bbd", "bb", "aabbc", "abbcd", "ac"]
    encoded = build_spellings(vocabulary)
    path_batches = CountTrie(encoded.vectors).search(build_spellings(["cbb"]).vectors)
    leaves = {leaf for paths in path_batches for leaf in paths.starts}
    candidates = [
        word for word, leaf in zip(vocabulary, encoded.leaves) if leaf in leaves
    ]
    assert candidates == ["bbc", "abbc", "bbcd", "abc"]


@pytest.mark.parametrize("shard_words", [100_000, 40])
def test_groups_match_reference_regardless_of_shard_size(spark, shard_words):
    rng = random.Random(1)
    words = {"".join(rng.choices(LETTERS, k=rng.randrange(7))) for _ in range(2500)}
    # These anagrams skew the trie by putting a third of all words into one leaf.
    words |= set(map("".join, permutations(LETTERS)))
    counts = {word: rng.choice([1, 2, 2, 4, 9, 20, 50]) for word in sorted(words)}
    actual = group_variants(
        create_counts_df(spark, counts.items()), shard_words=shard_words
    )
    assert_same_rows(actual, reference_variants(counts))


def test_skewed_leaf_is_split_across_shards(spark):
    words = [*map("".join, permutations("abcdefg")), *(f"{n:b}" for n in range(5000))]
    words_df = create_df(spark, "word string", zip(words)).withColumns(
        {"n": F.lit(1), "lot": F.xxhash64("word")}
    )
    routed = spelling._route_to_shards(
        pa.concat_batches(words_df.toArrow().to_batches()),
        spelling._compute_shard_boundaries(words_df, 20),
    )
    primary_rows = [row for row in routed.to_pylist() if not row["is_guest"]]
    assert sorted(row["word"] for row in primary_rows) == sorted(words)
    assert (
        max(Counter(row["shard"] for row in primary_rows).values())
        < 2 * len(words) / 20
    )


def test_resolves_variant_chains_to_root_and_handles_edge_cases(spark):
    chain = [("a" * length, 2**length) for length in range(12)]
    long_word = "xy" * 50_000
    edge_cases = [
        (None, 5),
        ("zero", 0),
        ("zeros", None),
        (long_word, 1),
        (long_word[1:], 1),
        (long_word[1:], 1),
    ]
    ties = [("tied", 2), ("tiéd", 4), ("tier", 4), ("ties", 3)]
    actual = group_variants(
        create_counts_df(spark, chain + edge_cases + ties)
    ).toArrow()
    assert_same_rows(
        actual,
        reference_variants(dict([*chain, *ties, (long_word, 1), (long_word[1:], 2)])),
    )
    roots = dict(zip(actual["word"].to_pylist(), actual["root"].to_pylist()))
    assert [roots[word] for word in ("", "tied", "ties", long_word)] == [
        "a" * 11,
        "tier",
        "ties",
        long_word[1:],
    ]


def test_word_counts_cover_full_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_corpus(1, 50),
        (9, "ÉCOLE École écolE a×b÷c" * 3),
        (10, "z" * 300_000),
    ]
    counts = Counter(word for _, text in rows for word in reference_letter_runs(text))
    words_df = extract_words(documents(spark, rows))
    assert_same_rows(count_words(words_df, 1, 1), counts.items())
    expected_with_defaults = [
        (word, n) for word, n in counts.items() if len(word) >= 5 and n >= 3
    ]
    assert_same_rows(count_words(words_df), expected_with_defaults)


def test_empty_input_returns_no_rows(spark):
    assert (
        group_variants(count_words(extract_words(documents(spark, [])))).collect() == []
    )


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="min_ratio"):
        group_variants(create_counts_df(spark, []), min_ratio=1)
