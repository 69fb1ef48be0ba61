"""Brute-force reference implementation of spelling variants that enumerates every possible edit."""

import re


def reference_letter_runs(text):
    return [
        run.encode().lower().decode() for run in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def find_edit_neighbours(words):
    """Map each word to the words that are one deletion, insertion or substitution away."""
    vocab = set(words)
    neighbours = {word: set() for word in words}
    alphabet = set("".join(vocab))
    for word in vocab:
        # Long words are rare, so compare them directly instead of enumerating their edits.
        edits = (
            _generate_edits(word, alphabet)
            if len(word) < 100
            else (w for w in vocab if _is_one_edit_apart(word, w))
        )
        for other in vocab.intersection(edits) - {word}:
            neighbours[word].add(other)
            neighbours[other].add(word)
    return neighbours


def reference_variants(counts):
    """Return ``(word, form, root, n, n_near, form_n)`` rows."""
    neighbours = find_edit_neighbours(counts)
    forms = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if candidates and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in forms.items()
    ]


def _generate_edits(word, alphabet):
    return (
        word[:pos] + char + word[pos + 1 :]
        for pos in range(len(word))
        for char in ("", *alphabet)
    )


def _is_one_edit_apart(word, other):
    pos = next(
        (i for i, pair in enumerate(zip(word, other)) if pair[0] != pair[1]), len(other)
    )
    return len(word) - len(other) in (0, 1) and word[pos + 1 :] in (
        other[pos:],
        other[pos + 1 :],
    )
