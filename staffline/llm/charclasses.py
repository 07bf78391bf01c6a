"""Character classes for tokenizer split patterns, written for the ``re`` module.

Split patterns of public tokenizers use Unicode classes (letters, numbers,
white space) that ``re`` lacks. The classes are asked of the tokenizer library
itself, whose Unicode version may be newer than Python's, so no table is kept here.
"""

from __future__ import annotations

from functools import cache

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

# The characters with the Unicode property White_Space, as a class body.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"


# Letters and numbers lie in the first four planes of Unicode.
_PLANES = 0x40000


@cache
def category_class(major: str) -> str:
    """The body of a character class with all letters (L) or numbers (N).

    It takes about a second, so the Spark driver builds the patterns and ships them.
    """
    codes = [*range(0xD800), *range(0xE000, _PLANES)]  # without surrogates
    others = Split(Regex(rf"\p{{{major}}}+"), "removed").pre_tokenize_str("".join(map(chr, codes)))
    ranges, end = [], 0
    for _, (start, after) in [*others, ("", (len(codes), 0))]:
        if start > end:
            ranges.append((codes[end], codes[start - 1]))
        end = after
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in ranges)
