"""Benchmark items inside documents, also where their numbers or names were changed.

Words become templates: numbers and units turn into typed placeholders, other
words lose case and punctuation; in a second form names are placeholders too.
Neither form depends on where a sentence or a line begins. Windows of five
template words are hash-joined with those of the benchmark. Each hit lays the
item over the document, and all windows whose words agree there count: equal
words, two numbers, two units or two names. Where a passage has no capitals,
any word but a common one can stand for a name. A document holds an item if one
of its regions has at least 80 % of the item's windows, and each of the item's
slot values stands for one value of the document throughout.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import windows

WINDOW, SHARE = 5, 0.8
BLOCK_ITEMS = 20_000
REMEMBERED = 200_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces lb lbs pound pounds ton tons ml l liter liters litre litres "
    "gallon gallons second seconds minute minutes hour hours day days week weeks month months year years mph kph percent degrees dollar dollars euro euros cent cents".split()
)
# Numbers written as words; "one" and its like are articles more often than numbers.
NUMBER_WORDS = frozenset(
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty "
    "sixty seventy eighty ninety hundred thousand million "
    "zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig hundert tausend "
    "deux trois quatre cinq sept huit neuf dix onze douze vingt cent mille "
    "dos tres cuatro cinco seis siete ocho nueve diez once doce veinte cien mil "
    "два две три четыре пять шесть семь восемь девять десять сто тысяча".split()
)
# Words that are no names although sentences open with them.
COMMON = frozenset(
    "a about after all also although an and any are as at because before both but by calculate can choose compute consider could describe determine did do does during each "
    "evaluate every explain find first for from give given had has have he her here his how however i if in is it its let list many may more most my no not now of on one or "
    "our prove she should show simplify since so solve some state such than that the their then there these they this those to under until was we were what when where which "
    "while who whom whose why will with would write you your "
    "aber als alle am auf aus bei berechne bestimme das dem den der des die dies diese dieser ein eine einem einen einer er es für hat ich ihr im ist jede jeder man mit nach "
    "nicht oder sie sind und von vor wann warum was welche welcher welches wenn wer wie wieviel wir wo zu zum zur "
    "au aux avec ce ces cette chaque combien comment dans de elle en est et il ils je la le les leur mais nous on où par pour pourquoi quand que quel quelle quelles quels qui "
    "quoi sa si son sont sur un une vous "
    "al como con cuando cuál cuáles cuánto cuántos cuántas cómo del dónde el ella ellos esta este los las lo para pero por porque qué quién se sin su sus una uno y "
    "в во где для если и из как какая какие какой когда кто мы на не но о он она они от по почему при с сколько что чему это".split()
)
_MATCH = "array<struct<item_id:bigint,share:double,reworded:boolean>>"
_BARE = re.compile(r"[^\W_]+(?:['’-][^\W_]+)*")


def _code(word: str) -> int:
    return int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


NUMBER, NAME, UNIT = _code("\x01number"), _code("\x01name"), _code("\x01unit")


class _Templates(dict):
    """Word -> its row in ``table``, four values each; row 0 stands for pure punctuation."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.table = array("Q", [0] * 4)

    def __missing__(self, word: str) -> int:
        letters = word.isalpha()
        bare = word if letters else "".join(_BARE.findall(word))
        plain = bare.lower()
        if not plain:
            self[word] = 0
            return 0
        exact = code = _code(plain)
        if plain in NUMBER_WORDS or not letters and any(map(str.isdigit, bare)):
            code = NUMBER
        elif plain in UNITS:
            code = UNIT
        content = code == exact and len(bare) > 1 and plain not in COMMON
        named = NAME if content and bare[0].isupper() and not bare.isupper() else code
        self[word] = row = len(self.table) // 4
        self.table.extend((exact, code, named, content))
        return row


_templates = _Templates()


class Template:
    """A text's words but for pure punctuation: ``exact`` hashes, ``plain`` and ``named`` templates, and whether each can be a name."""

    def __init__(self, text: str | None):
        if len(_templates) >= REMEMBERED:
            _templates.forget()
        rows = np.fromiter(map(_templates.__getitem__, (text or "").split()), np.int64)
        rows = rows[rows > 0]
        self.exact, self.plain, self.named, content = np.ascontiguousarray(np.frombuffer(_templates.table, np.uint64).reshape(-1, 4)[rows].T)
        self.content = content > 0

    def __len__(self) -> int:
        return len(self.exact)

    def hashes(self, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and hashes of the windows of ``size`` words: all plain ones, and those with names if two words or more are none."""
        plain, named = windows(self.plain, size) + np.uint64(size), windows(self.named, size) + np.uint64(size)
        names = _sums(self.named == NAME, size)
        at = np.flatnonzero((names > 0) & (names <= size - 2))
        return [(np.arange(len(plain)), plain), (at, named[at])]


def _sums(flags: np.ndarray, size: int) -> np.ndarray:
    """How many flags are set in each run of ``size``."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[size:] - total[:-size]


class Benchmark:
    """A block of benchmark items, indexed by the hashes of their template windows."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.items = [], []
        hashes, owners, places = [], [], []
        for item_id, text in items:
            item = Template(text)
            if not len(item):
                continue
            for at, found in item.hashes(min(WINDOW, len(item))):
                hashes.append(found)
                owners.append(np.full(len(found), len(self.ids)))
                places.append(at)
            self.ids.append(item_id)
            self.items.append(item)
        joined = np.concatenate(hashes or [np.zeros(0, np.uint64)])
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners = np.concatenate(owners)[order] if owners else order
        self.places = np.concatenate(places)[order] if places else order
        self.lengths = sorted({min(WINDOW, len(item)) for item in self.items})
        self.sieve = np.zeros(2**20, bool)
        self.sieve[self.hashes >> np.uint64(44)] = True

    def matches(self, text: str | None) -> list[tuple[int, float, bool]]:
        """(item_id, share of its windows, whether slots differ) of each item that the text holds."""
        doc = Template(text)
        shifts: dict[int, set[int]] = defaultdict(set)
        for size in self.lengths:
            for places, found in doc.hashes(size) if len(doc) >= size else []:
                at = np.flatnonzero(self.sieve[found >> np.uint64(44)])
                low, high = np.searchsorted(self.hashes, found[at]), np.searchsorted(self.hashes, found[at], "right")
                for place, a, b in zip(places[at[high > low]].tolist(), low[high > low].tolist(), high[high > low].tolist()):
                    for owner, own in zip(self.owners[a:b].tolist(), self.places[a:b].tolist()):
                        shifts[owner].add(place - own)
        out = []
        for owner, starts in sorted(shifts.items()):
            item = self.items[owner]
            found = [(s, p) for s in sorted(starts) for p in _agreeing(item, doc, s)]
            if len({p for _, p in found}) >= SHARE * _size(item) and (best := _best(item, doc, found)):
                out.append((int(self.ids[owner]), *best))
        return out


def _size(item: Template) -> int:
    return len(item) - min(WINDOW, len(item)) + 1


def _agreeing(item: Template, doc: Template, shift: int) -> list[int]:
    """The item's windows that agree word for word with the document if the item begins at its word ``shift``."""
    a, b = max(0, -shift), min(len(item), len(doc) - shift)
    own, other = slice(a, b), slice(a + shift, b + shift)
    names = doc.named[other] == NAME
    if not names.any():
        names = doc.content[other]
    same = (item.plain[own] == doc.plain[other]) | (item.named[own] == NAME) & names
    size = min(WINDOW, len(item))
    return (np.flatnonzero(_sums(same, size) == size) + a).tolist()


def _best(item: Template, doc: Template, found: list[tuple[int, int]]) -> tuple[float, bool] | None:
    """The region with most of the item's windows, if it has enough and its slots agree."""
    n = _size(item)
    slack = max(2, n // 4)
    shifts, best = np.array([s for s, _ in found]), None
    for shift in dict.fromkeys(shifts.tolist()):
        a, b = np.searchsorted(shifts, [shift, shift + slack + 1])
        share = len({p for _, p in found[a:b]}) / n
        if share >= SHARE and (best is None or share > best[0]):
            agree, reworded = _slots(item, doc, found[a:b])
            if agree:
                best = (share, reworded)
    return best


def _slots(item: Template, doc: Template, found: list[tuple[int, int]]) -> tuple[bool, bool]:
    """Whether at least 80 % of the slots keep to one value for each of the item's values, and whether any differs."""
    values: dict[tuple[int, int], Counter] = defaultdict(Counter)
    aligned = {p + j: s + p + j for s, p in found for j in range(min(WINDOW, len(item)))}
    slots = [(int(item.named[i]), int(item.exact[i]), int(doc.exact[j])) for i, j in aligned.items() if item.named[i] in (NUMBER, NAME, UNIT)]
    for kind, own, other in slots:
        values[kind, own][other] += 1
    kept = sum(c.most_common(1)[0][1] for c in values.values())
    return kept >= SHARE * len(slots), any(own != other for _, own, other in slots)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items (item_id, text) in blocks of at most BLOCK_ITEMS, so that each block can be sent to every task."""
    rows = benchmark.select("item_id", "text").filter("text IS NOT NULL").distinct()
    blocks = -(-rows.count() // BLOCK_ITEMS) * 2
    for i in range(blocks if blocks > 2 else min(blocks, 1)):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i) if blocks > 2 else rows
        yield [(r[0] if r[0] is not None else -1, r[1]) for r in part.collect()]


def _held(text: Column, block: Broadcast) -> Column:
    @F.pandas_udf(_MATCH)
    def held(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Benchmark(block.value)
        for texts in batches:
            yield texts.map(lambda t: [{"item_id": i, "share": s, "reworded": r} for i, s, r in index.matches(t)])

    return held(text)


def items_held(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items that each text holds: an array of (item_id, share, reworded), empty if none.

    NULL and empty texts hold none. Items without words are never held; an item
    of fewer than five words counts if its template occurs as a whole.
    """
    columns = []
    for items in benchmark_blocks(benchmark):
        columns.append(_held(text, benchmark.sparkSession.sparkContext.broadcast(items)))
    return F.concat(*columns) if columns else F.array().cast(_MATCH)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, reworded) for every benchmark item that a document of ``docs`` (doc_id, text) holds."""
    return docs.select("doc_id", F.explode(items_held(F.col("text"), benchmark)).alias("held")).select("doc_id", "held.*")
