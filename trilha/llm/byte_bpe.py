"""Byte-level BPE encoding by a lazily built transducer, and streaming decoding.

BPE joins the lowest-ranked neighbours first, so it seems to need the whole word. But the last
token of every prefix is unique, and it is the only token that ends the prefix and that BPE
leaves apart from the token before it. Reading a word byte by byte thus needs a bounded memory:
the places where a token that is still being read may have begun, each with the tokens
up to there. Tokens that all places agree on are emitted at once. These memories are the states of a
finite-state transducer; a state's transitions are computed when first taken and then kept.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex

# How text is cut into words before merging; fixed by the published vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_STATES = 250_000
KEPT_WORDS = 400_000
_ROOT = 0


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Transducer:
    """Encodes single words (byte strings) with the merges that the ranks imply."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        numbers: dict[bytes, int] = {b"": _ROOT}
        for token in ranks:
            for end in range(1, len(token) + 1):
                numbers.setdefault(token[:end], len(numbers))
        inner = {numbers[token[:end]] for token in ranks for end in range(len(token))}
        #: (node, byte) to the next node, the token that ends there or None, and whether longer ones go on
        self.next = {
            numbers[prefix[:-1]] << 8 | prefix[-1]: (node, ranks.get(prefix), node in inner) for prefix, node in numbers.items() if prefix
        }
        self.apart: dict[int, bool] = {}
        self.histories: dict[tuple[bytes, int], list[tuple[bytes, int]]] = {}
        self._forget()

    def _forget(self) -> None:
        start = (-1, ((_ROOT, ()),))
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}
        if len(self.apart) > 4 * KEPT_STATES:
            self.apart.clear()

    def halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose join makes the token: lowest-ranked neighbours are joined until two parts are left."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(parts[i] + parts[i + 1], 1 << 60), i) for i in range(len(parts) - 1))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def history(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at the token's left (0) or right (1) end while it is built, and the rank that ends each."""
        key = (token, side)
        known = self.histories.get(key)
        if known is None:
            known = [(token, 1 << 60)]
            if len(token) > 1:
                inner = self.history(self.halves(token)[side], side)
                known = [*inner[:-1], (inner[-1][0], self.ranks[token]), *known]
            self.histories[key] = known
        return known

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they meet.

        It does unless, at some time while both are built, joining across the border comes
        before the next join on either side. Of equal ranks the join further left comes first.
        """
        lefts, rights = self.history(self.tokens[left], 1), self.history(self.tokens[right], 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = lefts[i], rights[j]
            across = self.ranks.get(a + b)
            if across is not None and across < a_ends and across <= b_ends:
                return False
            if a_ends == b_ends == 1 << 60:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _ending(self, state: int, byte: int) -> tuple[int, ...]:
        """The tokens not emitted yet if the word ends after this byte: the longest last token that stays apart counts."""
        before, places = self.states[state]
        following, apart = self.next.get, self.apart
        for node, path in places:
            reached = following(node << 8 | byte)
            if reached is not None and reached[1] is not None:
                left, token = path[-1] if path else before, reached[1]
                pair = left << 32 | token
                fits = left < 0 or apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stays_apart(left, token)
                if fits:
                    return (*path, token)
        raise ValueError("a single byte is not in the vocabulary")

    def _step(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        complete = self._ending(state, byte)
        before, places = self.states[state]
        following, waits = [], False  # waits: a token may have begun right after the emitted ones
        for node, path in places:
            reached = self.next.get(node << 8 | byte)
            if reached is not None and reached[2]:
                following.append((reached[0], path))
                waits = waits or not path
        following.append((_ROOT, complete))
        emitted = ()
        if not waits:
            agreed = min([len(path) for _, path in following])
            for _, path in following:
                while path[:agreed] != complete[:agreed]:
                    agreed -= 1
            if agreed:
                emitted = complete[:agreed]
                following = [(node, path[agreed:]) for node, path in following]
                waits = any([not path for _, path in following])
        # the token before only matters to one that begins right after it; otherwise words share the state
        reached = ((emitted[-1] if emitted else before) if waits else -1, tuple(following))
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
        self.steps[state << 8 | byte] = number, emitted
        return number, emitted

    def encode(self, word: bytes) -> list[int]:
        whole = self.ranks.get(word)
        if whole is not None or not word:
            return [whole] if word else []
        if len(self.states) > KEPT_STATES:
            self._forget()
        steps, state, ids = self.steps, 0, []
        for byte in word[:-1]:
            step = steps.get(state << 8 | byte) or self._step(state, byte)
            state = step[0]
            if step[1]:
                ids.extend(step[1])
        ids.extend(self._ending(state, word[-1]))  # no state is made for an end, as few words share it
        return ids


class Codec(dict):
    """Encodes and decodes texts; as a dict it keeps the packed ids of words seen before."""

    def __init__(self, path: str) -> None:
        super().__init__()
        ranks = load_ranks(path)
        self.transducer = Transducer(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.tokens = [self.transducer.tokens.get(i, b"") for i in range(max(ranks.values()) + 1)]

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.transducer.encode(word.encode()), "<u4").tobytes()
        if len(self) < KEPT_WORDS and len(word) <= 40:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: Iterable[np.ndarray]) -> Iterator[str]:
        """Text as blocks of ids arrive; a character cut by a block's end comes with the next block."""
        state = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in ids:
            yield state.decode(b"".join(map(self.tokens.__getitem__, block.tolist())))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    return Codec(path)
