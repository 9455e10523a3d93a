"""The IAB content-category vocabulary and the interest-flag expressions.

The complete vocabulary lists, for each top-level category IABn (n = 1..26), the
code IABn followed by its sub-codes IABn-1 .. IABn-k. The legacy vocabulary is the
391-slot list the original click model was trained with; it differs from the
complete one in three places (see `legacy_vocabulary`). Feature slots follow the
legacy list by default so that models stay comparable.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of sub-codes k of each top-level category IAB1 .. IAB26, in order.
SUBCODE_COUNTS = (
    7, 23, 12, 11, 15, 9, 45, 18, 31, 9, 5, 3, 12, 8, 10, 7, 44, 6, 36, 27, 3, 4, 10, 0, 7, 4,
)


@lru_cache(maxsize=None)
def complete_vocabulary() -> tuple[str, ...]:
    """All 392 codes: IAB1, IAB1-1, ..., IAB1-7, IAB2, ..., IAB26-4."""
    codes: list[str] = []
    for n, k in enumerate(SUBCODE_COUNTS, start=1):
        codes.append(f"IAB{n}")
        codes.extend(f"IAB{n}-{j}" for j in range(1, k + 1))
    return tuple(codes)


@lru_cache(maxsize=None)
def legacy_vocabulary() -> tuple[str, ...]:
    """The 391-slot legacy list: the complete list with slot 53 holding IAB2-8 instead
    of IAB4-8, slot 83 holding IAB9 instead of IAB7, and IAB24 left out. IAB2-8 and
    IAB9 therefore each own two slots."""
    codes = list(complete_vocabulary())
    assert codes[53] == "IAB4-8" and codes[83] == "IAB7"
    codes[53] = "IAB2-8"
    codes[83] = "IAB9"
    codes.remove("IAB24")
    return tuple(codes)


def vocabulary(name: str) -> tuple[str, ...]:
    if name == "legacy":
        return legacy_vocabulary()
    if name == "complete":
        return complete_vocabulary()
    raise ValueError(f"unknown vocabulary {name!r}; use 'legacy' or 'complete'")


def _code_to_slots(codes: tuple[str, ...]) -> Column:
    """Literal map from each distinct code to the array of its slots."""
    slots: dict[str, list[int]] = {}
    for i, code in enumerate(codes):
        slots.setdefault(code, []).append(i)
    keys = F.array(*[F.lit(c) for c in slots])
    values = F.array(*[F.array(*[F.lit(s) for s in v]) for v in slots.values()])
    return F.map_from_arrays(keys, values)


def _slots_by_number(codes: tuple[str, ...]) -> Column:
    """Literal array that holds the slots of all codes with which IABn-j begins at 100 n + j, and
    those of IABn at 100 n."""
    slots: list[list[int]] = [[] for _ in range(100 * (len(SUBCODE_COUNTS) + 1))]
    for n in range(1, len(SUBCODE_COUNTS) + 1):
        for j in range(100):
            text = f"IAB{n}-{j}" if j else f"IAB{n}"
            slots[100 * n + j] = [i for i, code in enumerate(codes) if text.startswith(code)]
    return F.from_json(F.lit(str(slots)), "array<array<int>>")


def substring_slots(interests: Column, codes: tuple[str, ...]) -> Column:
    """Sorted slots whose code occurs anywhere in `interests` as a substring.

    Every code begins with 'IAB', so all codes that occur at one place begin the longest one that
    can stand there. One search finds these, and the number of each leads straight to the slots of
    all codes it begins with, so that the cost of a row does not depend on the size of the vocabulary.
    """
    longest = F.regexp_extract_all(F.coalesce(interests, F.lit("")),
                                   F.lit("IAB((?:2[0-6]|1[0-9]|[1-9])(?:-[1-9][0-9]?)?)"), F.lit(1))
    lookup = _slots_by_number(codes)

    def slots(code: Column) -> Column:
        sub = F.when(F.contains(code, F.lit("-")), F.substring_index(code, "-", -1).cast("int")).otherwise(0)
        number = 100 * F.substring_index(code, "-", 1).cast("int") + sub
        return F.coalesce(F.get(lookup, number), F.array().cast("array<int>"))

    return F.sort_array(F.array_distinct(F.flatten(F.transform(longest, slots))))


def interest_tokens(interests: Column) -> Column:
    """Comma-separated tokens, trimmed of white space, empty ones dropped."""
    parts = F.split(F.coalesce(interests, F.lit("")), ",")
    trimmed = F.transform(parts, lambda t: F.regexp_replace(t, r"^\s+|\s+$", ""))
    return F.filter(trimmed, lambda t: t != F.lit(""))


def token_slots(interests: Column, codes: tuple[str, ...]) -> Column:
    """Sorted slots whose code equals one of the comma-separated tokens exactly."""
    lookup = _code_to_slots(codes)
    known = F.filter(interest_tokens(interests), lambda t: F.map_contains_key(lookup, t))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(known, lambda t: lookup[t]))))


def interest_slots(interests: Column, vocabulary_name: str = "legacy",
                   match: str = "substring") -> Column:
    """Slots set for an interests string, under a vocabulary and a match rule."""
    codes = vocabulary(vocabulary_name)
    if match == "substring":
        return substring_slots(interests, codes)
    if match == "token":
        return token_slots(interests, codes)
    raise ValueError(f"unknown match rule {match!r}; use 'substring' or 'token'")


def slots_to_flags(slots: Column, width: int) -> Column:
    """Dense array of `width` doubles: 1.0 at the given slots, which are sorted, else 0.0. `slots`
    is read twice, so a column that holds them already is cheaper than an expression for them."""
    starts, ends = F.concat(F.array(F.lit(-1)), slots), F.concat(slots, F.array(F.lit(width)))
    # Each run is a flag and the zeros up to the next one; the first flag stands before slot 0.
    runs = F.zip_with(starts, ends, lambda start, end: F.array(
        F.array(F.lit(1.0)), F.array_repeat(F.lit(0.0), end - start - 1)))
    return F.slice(F.flatten(F.flatten(runs)), 2, width)
