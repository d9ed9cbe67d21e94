"""Document fingerprints from closed syncmers, in built-in functions only.

A k-mer is a run of four consecutive words. It is a closed syncmer if the
smallest hash of its inner runs of two words lies at its first or last place.
The choice depends on the k-mer alone, so an edit elsewhere in the text changes
no anchor. A fingerprint keeps every anchor with its position, so two texts are
compared by the anchors that stand in the same order and distance in both.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH, LOW = -(2**32), 2**32 - 1


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once per row, however often the body names it."""
    return F.get(F.transform(F.array(value), body), 0)


def anchors(text: Column) -> Column:
    """The text's closed syncmers in text order: a 32-bit hash above the 32-bit place of its first word.

    A text that has none, because it is short, has its own hash as its one
    anchor, at place 0. NULL and texts without words have no anchors.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def select(inner: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            middle, last = F.get(inner, i + 1), F.get(inner, i + 2)
            edge = ((first <= middle) & (first <= last)) | ((last <= middle) & (last <= first))
            return F.when(edge, F.xxhash64(first, last).bitwiseAND(HIGH).bitwiseOR(i.cast("long")))

        return F.array_compact(F.transform(inner, anchor))

    def inner_runs(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.when(i + 1 < F.size(hashes), F.xxhash64(h, F.get(hashes, i + 1))))

    def chosen(hashes: Column) -> Column:
        whole = F.when(F.size(hashes) > 0, F.array(F.xxhash64(hashes).bitwiseAND(HIGH))).otherwise(F.array().cast("array<bigint>"))
        return _bound(_bound(inner_runs(hashes), select), lambda found: F.when(F.size(found) > 0, found).otherwise(whole))

    return _bound(F.transform(words, lambda w: F.xxhash64(w)), chosen)


def fingerprint(text: Column) -> Column:
    """All anchors in text order as 16-digit hexadecimal numbers, joined by spaces: 8 digits of hash, 8 of place.

    Texts with the same words in the same order have equal fingerprints; NULL and
    texts without words have the empty one.
    """
    return F.array_join(F.transform(anchors(text), lambda a: F.lpad(F.lower(F.hex(a)), 16, "0")), " ")


def _numbered(found: Column, side: int) -> Column:
    """Structs (hash, n, side, place) of the anchors; n counts the earlier ones of equal hash."""

    def with_starts(ordered: Column) -> Column:
        changes = lambda a, i: (i == 0) | (a.bitwiseAND(HIGH) != F.get(ordered, i - 1).bitwiseAND(HIGH))
        starts = F.array_compact(F.transform(ordered, lambda a, i: F.when(changes(a, i), i)))
        return _bound(starts, lambda starts: numbered(ordered, starts))

    def numbered(ordered: Column, starts: Column) -> Column:
        runs = F.transform(starts, lambda s, g: F.sequence(F.lit(0), F.coalesce(F.get(starts, g + 1), F.size(ordered)) - s - 1))
        entry = lambda a, n: F.struct(a.bitwiseAND(HIGH).alias("hash"), n.alias("n"), F.lit(side).alias("side"), a.bitwiseAND(LOW).alias("place"))
        return F.zip_with(ordered, F.flatten(runs), entry)

    return _bound(F.sort_array(found), with_starts)


def likeness(left: Column, right: Column) -> Column:
    """Share, 0 to 1, of the anchors of two fingerprinted texts that match in position.

    The n-th anchor of a hash in one text pairs with the n-th in the other. A pair
    matches if it is as far from the text's start in both, or as far from the pair
    before or after it. Two empty fingerprints are alike (1); an empty and another
    are not (0).
    """
    read = lambda text: F.transform(F.split(text, " "), lambda a: F.conv(a, 16, -10).cast("long"))

    def pairs(merged: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            y = F.get(merged, i + 1)
            return F.when((x["hash"] == y["hash"]) & (x["n"] == y["n"]), F.struct(x["place"].alias("place"), (y["place"] - x["place"]).alias("shift")))

        return F.sort_array(F.array_compact(F.transform(merged, pair)))

    def share(merged: Column) -> Column:
        def matched(found: Column) -> Column:
            near = lambda p, i: (p["shift"] == 0) | F.coalesce(p["shift"] == F.get(found, i - 1)["shift"], F.lit(False)) | F.coalesce(p["shift"] == F.get(found, i + 1)["shift"], F.lit(False))
            return F.size(F.filter(found, near))

        return 2.0 * _bound(pairs(merged), matched) / F.size(merged)

    both = F.sort_array(F.concat(_numbered(read(left), 0), _numbered(read(right), 1)))
    return F.when(left == right, 1.0).when((left == "") | (right == ""), 0.0).otherwise(_bound(both, share))
