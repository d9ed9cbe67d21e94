"""Tokenizing texts word by word with a memory of words already encoded.

Valid for tokenizers whose pieces never span the cuts between chunks. Each new
chunk is encoded once per worker, in multithreaded batches.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 1_000_000
AT_ONCE = 10_000
TOGETHER = 200

#: Case, white space, punctuation and numbers around words: shows whether a tokenizer can go word by word.
_PROBE = "Ab aB ab. AB, c3 d.\n\tE  f,, it's IT'S\nx . y İ. ß, \u00a0z"


def at_spaces(text: str) -> list[str]:
    """Cuts at spaces and line feeds, for tokenizers that drop white space."""
    return text.replace("\n", " ").split(" ")


def in_parts(chunk: str) -> tuple[str, ...]:
    """The chunk in parts that are encoded alike by themselves, for tokenizers that ignore case and never join letters with punctuation."""
    if chunk[-1:] in (".", ",") and chunk[-2:-1].isascii() and chunk[-2:-1].isalpha():
        return (*in_parts(chunk[:-1]), chunk[-1])
    return (chunk.lower() if chunk.isascii() and chunk.isalpha() else chunk,)


def whole(chunk: str) -> tuple[str, ...]:
    return (chunk,)


def encoded_apart(tokenizer: Tokenizer, words: list[str], pack: Callable[[list[int]], bytes], width: int) -> list[bytes]:
    """Packed ids of each word, for tokenizers that drop line feeds: many words are encoded as one text and cut by offset."""
    groups = [words[i : i + TOGETHER] for i in range(0, len(words), TOGETHER)]
    out = []
    for group, found in zip(groups, tokenizer.encode_batch(["\n".join(g) for g in groups], add_special_tokens=False)):
        starts = np.cumsum([0, *(len(w) + 1 for w in group)])
        cuts = (np.searchsorted(np.array([o[0] for o in found.offsets]), starts) * width).tolist()
        ids = pack(found.ids)
        out += [ids[i:j] for i, j in zip(cuts, cuts[1:])]
    return out


def encoded_between(tokenizer: Tokenizer, chunks: list[str], separator: int, type_code: str) -> list[bytes]:
    """Packed ids of each chunk: many are encoded as one text and cut at ``separator``, the id that only line feeds get."""
    joined = ["\n".join(chunks[i : i + TOGETHER]) for i in range(0, len(chunks), TOGETHER)]
    out = []
    for found in tokenizer.encode_batch_fast(joined, add_special_tokens=False):
        ids = np.array(found.ids, type_code)
        packed, start = ids.tobytes(), 0
        for end in (np.flatnonzero(ids == separator) * ids.itemsize).tolist():
            out.append(packed[start:end])
            start = end + ids.itemsize
        out.append(packed[start:])
    return out


class ChunkEncoder:
    """Turns texts into packed little-endian ids of ``width`` bytes each."""

    _made: dict[tuple[int, int], ChunkEncoder] = {}

    def __init__(self, tokenizer: str | Tokenizer, width: int, cut: Callable[[str], list[str]] = at_spaces, parts: Callable[[str], tuple[str, ...]] = in_parts, remembered: int = REMEMBERED, separator: int | None = None):
        self.tokenizer = Tokenizer.from_str(tokenizer) if isinstance(tokenizer, str) else tokenizer
        self.parts, self.separator = parts, separator
        self.cut, self.type = cut, {2: "H", 4: "I"}[width]
        self.certain = {"": b""} if separator is None else {"": b"", "\n": self._packed([separator])}
        self.width, self.known, self.remembered = width, dict(self.certain), remembered
        self.apart = parts is in_parts and self._goes_by_word()

    @classmethod
    def shared(cls, tokenizer: str, width: int) -> ChunkEncoder:
        """This worker's encoder for the tokenizer, with what earlier tasks have taught it."""
        key = (hash(tokenizer), width)
        if key not in cls._made:
            cls._made = {key: cls(tokenizer, width)}
        return cls._made[key]

    def _goes_by_word(self) -> bool:
        """Whether the tokenizer gives words the same ids by themselves as within a text."""
        chunks = [p for c in self.cut(_PROBE) if c for p in self.parts(c)]
        alone = encoded_apart(self.tokenizer, chunks, self._packed, self.width)
        return b"".join(alone) == self._packed(self.tokenizer.encode(_PROBE, add_special_tokens=False).ids)

    def _packed(self, ids: list[int]) -> bytes:
        return array(self.type, ids).tobytes()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        texts = list(texts)
        if self.parts is in_parts and not self.apart:  # whole texts, for tokenizers that see more than words
            return [self._packed(self.tokenizer.encode(t, add_special_tokens=False).ids) for t in texts]
        out: list[bytes] = []
        for i in range(0, len(texts), 200):
            chunks = [self.cut(t) for t in texts[i : i + 200]]
            known, words = self.known, set().union(*chunks)
            new = words.difference(known)
            if len(known) + len(new) > self.remembered:  # start afresh: frequent words are soon known again
                known.clear()
                known.update(self.certain)
                new = words.difference(known)
            if self.parts is whole:
                known.update(self._encode_new(list(new)))
            else:
                parts = {c: self.parts(c) for c in new}
                known.update(self._encode_new(list({p for ps in parts.values() for p in ps if p not in known})))
                known.update({c: b"".join(map(known.__getitem__, ps)) for c, ps in parts.items()})
            out += [b"".join(map(known.__getitem__, cs)) for cs in chunks]
        return out

    def _encode_new(self, chunks: list[str]) -> dict[str, bytes]:
        if len(chunks) > AT_ONCE:  # encodings take far more memory than the ids kept of them
            return {c: ids for i in range(0, len(chunks), AT_ONCE) for c, ids in self._encode_new(chunks[i : i + AT_ONCE]).items()}
        if self.apart:
            return dict(zip(chunks, encoded_apart(self.tokenizer, chunks, self._packed, self.width)))
        if self.separator is not None:
            return dict(zip(chunks, encoded_between(self.tokenizer, chunks, self.separator, self.type)))
        return {c: self._packed(e.ids) for c, e in zip(chunks, self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False))}
