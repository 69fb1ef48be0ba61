"""Pre-tokenization patterns that split text exactly as tiktoken does.

The ``regex`` module and tiktoken each bundle their own Unicode tables, and a letter in one version can be
unassigned in the other. Every Unicode class in a pattern is therefore pinned to tiktoken's definition.
tiktoken is only used to resolve these classes; it never processes document text.
"""

import sys
from itertools import chain, groupby

import regex
import tiktoken

_ESCAPE_PATTERN = r"(?s)\\[pP]\{[^}]*\}|\\."


def pin_unicode_classes(pattern: str) -> str:
    """Rewrite ``pattern`` for the ``regex`` module so that each Unicode class matches tiktoken's definition."""
    all_chars = "".join(
        map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    )
    classes = {
        escape for escape in regex.findall(_ESCAPE_PATTERN, pattern) if len(escape) > 2
    }
    replacements = {
        unicode_class: _pin_class(unicode_class, all_chars) for unicode_class in classes
    }
    # Set operations require version 1 syntax.
    return "(?V1)" + regex.sub(
        _ESCAPE_PATTERN, lambda match: replacements.get(match[0], match[0]), pattern
    )


def _pin_class(unicode_class: str, all_chars: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=unicode_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    tiktoken_chars = bytes(encoding.encode_ordinary(all_chars)).decode()
    mismatches = sorted(
        map(ord, set(tiktoken_chars) ^ set(regex.findall(unicode_class, all_chars)))
    )
    if not mismatches:
        return unicode_class
    runs = groupby(enumerate(mismatches), lambda pair: pair[1] - pair[0])
    ranges = "".join(
        _format_codepoint_range([codepoint for _, codepoint in run]) for _, run in runs
    )
    # Ranges are tested sequentially, so check their overall span first to rule out most characters.
    return f"[{unicode_class}~~[[{_format_codepoint_range(mismatches)}]&&[{ranges}]]]"


def _format_codepoint_range(codepoints: list[int]) -> str:
    return rf"\U{codepoints[0]:08x}-\U{codepoints[-1]:08x}"
