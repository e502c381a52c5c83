"""Where a pattern matches inside a text, with built-in functions only.

A span is a struct (start, end, match): code points from 0, the end exclusive. The parts between matches come from splitting
the text at the pattern; their lengths and those of the matches add up to the starts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_SPANS = "array<struct<start:bigint,end:bigint,match:string>>"
#: Matches whose lengths are added up one by one; each stretch of them is then moved to its place as a whole.
STRETCH = 256


def spans(text: Column, pattern: str, keep=None) -> Column:
    """Leftmost non-overlapping matches of a Java pattern that never matches the empty text, from left to right.

    ``keep`` takes a match and says whether it stays. A text without a match is searched once.
    """
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    none = F.array().cast(NO_SPANS)

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        one = F.array(F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("match")))
        return F.struct(end.alias("at"), F.concat(state["found"], one).alias("found"))

    def stretch(pairs: Column, first: Column) -> Column:
        """Spans of some matches, from where the first gap begins, and the length of all."""
        return F.aggregate(F.slice(pairs, first + 1, F.lit(STRETCH)), F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), add)

    def place(state: Column, part: Column) -> Column:
        moved = F.transform(part["found"], lambda x: F.struct(
            (x["start"] + state["at"]).alias("start"), (x["end"] + state["at"]).alias("end"), x["match"].alias("match")))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    def placed(pairs: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(pairs) - 1, F.lit(0)), F.lit(STRETCH))
        nowhere = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{NO_SPANS}>").alias("found"))
        return F.flatten(F.aggregate(F.transform(starts, lambda i: stretch(pairs, i)), nowhere, place, lambda state: state["found"]))

    pairs = F.filter(F.arrays_zip(gaps.alias("gap"), matches.alias("match")), lambda x: x["match"].isNotNull())
    found = F.transform(F.array(pairs), placed)[0]  # an array of one, so that the text is searched once for all stretches
    found = F.when(F.regexp_like(text, F.lit(pattern)), found)
    found = F.coalesce(found, F.array().cast(NO_SPANS))
    return found if keep is None else F.filter(found, lambda x: keep(x["match"]))


def listed(kinds: dict[str, Column]) -> Column:
    """``kind:start:end`` of all spans by start, then by the order of ``kinds``, comma-joined."""

    def tagged(place: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda x: F.struct(
            x["start"].alias("start"), F.lit(place).alias("place"), x["end"].alias("end"), F.lit(kind).alias("kind")))

    every = [tagged(place, kind, found) for place, (kind, found) in enumerate(kinds.items())]
    ordered = F.array_sort(F.concat(*every))
    return F.array_join(F.transform(ordered, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
