"""Unvectorized reference implementation of the two class-conditional Kneser-Ney models."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

from tests.llm.support import reference_terms

DISCOUNT, PADDING, END = 0.75, 50, ""


def word_bigrams(text):
    return list(pairwise([END, *reference_terms(text), END]))


def byte_ngrams(term):
    encoded = term.encode() + b" "
    return [(encoded[max(pos - 7, 0) : pos], byte) for pos, byte in enumerate(encoded)]


def by_context(counts):
    table = defaultdict(Counter)
    for (context, symbol), count in counts.items():
        table[context][symbol] += count
    return table


def interpolate(counts, total, symbol, lower_order_prob):
    discounted = {
        other: max(count - DISCOUNT, 0) / total
        for other, count in counts.items()
        if count
    }
    return discounted.get(symbol, 0) + (1 - sum(discounted.values())) * lower_order_prob


def binomial_log_likelihood(hits, trials):
    return sum(n * math.log(n / trials) for n in (hits, trials - hits) if n)


class ReferenceModels:
    """Reference models trained on ``(text, label)`` rows."""

    def __init__(self, examples):
        self.examples = examples
        self.bar = 1.5 * math.log(len(examples))
        bigrams = [Counter(), Counter()]
        ngrams = [Counter(), Counter()]
        for text, label in examples:
            bigrams[label].update(word_bigrams(text))
            ngrams[label].update(
                ngram for _, term in word_bigrams(text) for ngram in byte_ngrams(term)
            )
        self.pairs = list(map(by_context, bigrams))
        self.grams = list(map(by_context, ngrams))

        selected_bigrams = self.distinctive(lambda text, terms: set(word_bigrams(text)))
        candidate_ngrams = self.distinctive(
            lambda text, terms: [ngram for term in terms for ngram in byte_ngrams(term)]
        )
        selected_ngrams = {
            ngram for ngram in candidate_ngrams if self.last_byte_differs(*ngram)
        }
        self.own_pairs = [
            by_context({bigram: counts[bigram] for bigram in selected_bigrams})
            for counts in bigrams
        ]
        self.own_grams = [
            by_context({ngram: counts[ngram] for ngram in selected_ngrams})
            for counts in ngrams
        ]

        backoff_counts = Counter()
        for counts in ngrams:
            backoff_counts.update(
                {
                    ngram: 1 if ngram in selected_ngrams else count
                    for ngram, count in counts.items()
                }
            )
        byte_bigrams = Counter((context[-1:], byte) for context, byte in backoff_counts)
        byte_unigrams = Counter((b"", byte) for _, byte in byte_bigrams)
        self.gram_counts = ngrams[0] + ngrams[1]
        self.shared = list(
            map(by_context, (byte_unigrams, byte_bigrams, backoff_counts))
        )

    def distinctive(self, extract_features):
        densities = defaultdict(Counter)
        sum_squares = Counter()
        for text, label in self.examples:
            terms = {term for _, term in word_bigrams(text)}
            for feature, count in Counter(extract_features(text, terms)).items():
                densities[feature][label] += count / (len(terms) + PADDING)
                sum_squares[feature] += (count / (len(terms) + PADDING)) ** 2
        class_sizes = Counter(label for _, label in self.examples)

        def g_statistic(feature):
            total = densities[feature].total()
            log_likelihood_ratio = sum(
                density
                * math.log(density / total / (class_sizes[label] / class_sizes.total()))
                for label, density in densities[feature].items()
            )
            return 2 * log_likelihood_ratio * total / sum_squares[feature]

        return {feature for feature in densities if g_statistic(feature) > self.bar}

    def last_byte_differs(self, context, byte):
        hits, trials = zip(
            *((table[context][byte], table[context].total()) for table in self.grams)
        )
        per_class_loglik = sum(map(binomial_log_likelihood, hits, trials))
        return (
            not all(trials)
            or 2 * (per_class_loglik - binomial_log_likelihood(sum(hits), sum(trials)))
            > self.bar
        )

    def byte_probability(self, label, context, byte):
        probability = 1 / 256
        for level, suffix in zip(self.shared, (b"", context[-1:], context)):
            probability = interpolate(
                level[suffix], level[suffix].total(), byte, probability
            )
        class_counts = self.own_grams[label][context]
        context_total = self.grams[label][context].total()
        return interpolate(class_counts, context_total, byte, probability)

    def log_likelihood(self, text, label):
        total = 0.0
        for previous, term in word_bigrams(text):
            backoff_prob = math.prod(
                self.byte_probability(label, *ngram) for ngram in byte_ngrams(term)
            )
            class_counts = self.own_pairs[label][previous]
            context_total = self.pairs[label][previous].total()
            total += math.log(
                interpolate(class_counts, context_total, term, backoff_prob)
            )
        return total
