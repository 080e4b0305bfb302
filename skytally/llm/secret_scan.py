"""Find credentials in texts, by their known formats and by their randomness. Built-in functions only.

Everything happens within a row, so the scan is one pass without a shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import bind
from skytally.llm.frames import text_or_empty, with_struct_fields


class SecretFormat(NamedTuple):
    """A secret is `group` of a match of `pattern`, if it has `min_chars`. That group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


class CharacterClass(NamedTuple):
    """A run of `alphabet` is a secret if some `window` characters of it have `min_bits` of entropy each."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_FORMATS = (
    SecretFormat("assign", ASSIGNMENT_PATTERN, group=2, min_chars=12),
    SecretFormat("access", r"AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window of that class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 24, 3.6),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Strings that look random but are no secrets: words and paths, numbers, UUIDs, subresource checksums,
# placeholders, and alphabets written out.
ALLOW_LIST = (
    r"^[A-Za-z+/_-]+$",
    r"^[0-9/_-]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(256|384|512)-",
    r"(?i)example|sample|dummy|placeholder|changeme",
    r"(?i)abcdefgh|01234567",
)

_MICROBITS_PER_BIT = 10**6


def find_secrets(
    docs: DataFrame,
    formats: Sequence[SecretFormat] = SECRET_FORMATS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    whole_matches: bool = False,
) -> DataFrame:
    """`docs` with ``secrets``: an array of (kind, start, end), in code points from 0, the end exclusive.

    Matches are leftmost and do not overlap within a kind, but may across kinds. They are ordered by start, and
    ties as `formats` and then `classes` list the kinds. `allow_list` holds Java patterns that suppress a
    high-entropy string in which they are found; a match of a known format is never suppressed. With `whole_matches`,
    a format's span is its whole match rather than its group, so that of an assignment starts at its keyword.

    A null or empty text has no secrets. Every row is scanned alone, so null ids and repeated rows make no difference.
    """
    found = [
        _find_format_matches(text_or_empty(), one, whole_matches) for one in formats
    ]
    found += [
        _find_high_entropy_matches(text_or_empty(), one, allow_list) for one in classes
    ]
    kinds = F.array(*(F.lit(one.kind) for one in (*formats, *classes)))

    def ranked(matches: Column, rank: int) -> Column:
        return F.transform(
            matches,
            lambda match: _struct(
                start=match["start"], rank=F.lit(rank), end=match["end"]
            ),
        )

    ordered = F.sort_array(
        F.concat(*(ranked(matches, rank) for rank, matches in enumerate(found)))
    )
    secrets = F.transform(
        ordered,
        lambda span: _struct(
            kind=kinds[span["rank"]], start=span["start"], end=span["end"]
        ),
    )
    return with_struct_fields(docs, _struct(secrets=secrets))


def max_window_entropy(value: Column, alphabet: str, window: int) -> Column:
    """The greatest Shannon entropy, in bits per character, of `window` consecutive characters of `value`.

    Entropy is log2(window) - sum(c * log2(c)) / window over the counts c. Sliding on changes two counts, so the
    sum is updated rather than recomputed, in whole millionths so that no error builds up. All characters must be
    in `alphabet`. A value shorter than the window gives null.
    """
    terms = [
        round(count * math.log2(count or 1) * _MICROBITS_PER_BIT)
        for count in range(window + 2)
    ]
    gain_at = F.array(
        *(F.lit(more - fewer).cast("long") for fewer, more in pairwise(terms))
    )

    def least_sum(symbols: Column) -> Column:
        def slide(state: Column, entering: Column) -> Column:
            counts, seen = state["counts"], state["seen"]
            leaving = F.get(symbols, seen - window)
            change = gain_at[counts[entering]] - F.coalesce(
                F.get(gain_at, F.get(counts, leaving) - 1), F.lit(0)
            )
            total = state["total"] + F.when(entering == leaving, 0).otherwise(change)

            def recount(count: Column, symbol: Column) -> Column:
                return (
                    count
                    + (symbol == entering).cast("int")
                    - symbol.eqNullSafe(leaving).cast("int")
                )

            least = F.least(state["least"], F.when(seen + 1 >= window, total))
            return _struct(
                seen=seen + 1,
                counts=F.transform(counts, recount),
                total=total,
                least=least,
            )

        zeros = F.array_repeat(F.lit(0), len(alphabet))
        empty = _struct(
            seen=F.lit(0),
            counts=zeros,
            total=F.lit(0).cast("long"),
            least=F.lit(None).cast("long"),
        )
        return F.aggregate(symbols, empty, slide)["least"]

    positions = F.transform(
        F.split(value, ""), lambda character: F.instr(F.lit(alphabet), character) - 1
    )
    return math.log2(window) - bind(positions, least_sum) / (
        window * _MICROBITS_PER_BIT
    )


def _find_format_matches(
    text: Column, known: SecretFormat, whole_matches: bool
) -> Column:
    matches = _find_regex_matches(text, known.pattern, known.group, whole_matches)
    return F.filter(matches, lambda one: F.length(one["value"]) >= known.min_chars)


def _find_high_entropy_matches(
    text: Column, characters: CharacterClass, allow_list: Sequence[str]
) -> Column:
    def is_secret(candidate: Column) -> Column:
        value = candidate["value"]
        allowed = (
            value.rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.lit(False)
        )
        return ~allowed & (
            max_window_entropy(value, characters.alphabet, characters.window)
            >= characters.min_bits
        )

    return F.filter(
        _find_regex_matches(
            text, f"[{re.escape(characters.alphabet)}]{{{characters.window},}}"
        ),
        is_secret,
    )


def _find_regex_matches(
    text: Column, pattern: str, group: int = 0, whole_matches: bool = False
) -> Column:
    """(value, start, end) of `group` in each match; with `whole_matches`, the start is that of the match.

    Positions add up the lengths of the matches and of the gaps.
    """

    def span(match: Column, end: Column) -> Column:
        return _struct(value=match["value"], start=end - match["length"], end=end)

    def located(whole: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(whole))
        ends = _prefix_sums(
            F.zip_with(gaps, whole, lambda gap, match: F.length(gap) + F.length(match))
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else whole
        covered = whole if whole_matches else values
        matches = F.zip_with(
            values,
            covered,
            lambda value, part: _struct(value=value, length=F.length(part)),
        )
        return F.when(F.size(whole) > 0, F.zip_with(matches, ends, span)).otherwise(
            F.array()
        )

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def _prefix_sums(values: Column) -> Column:
    """Prefix sums by doubling strides. Appending to an array, which copies it, would take quadratic time."""
    exponents = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int"))
    strides = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    def widen(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda own, index: own + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(strides, values, widen)


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
