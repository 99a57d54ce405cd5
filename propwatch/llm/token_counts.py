"""Token counts of byte-level BPE vocabularies by finite-state transducers.

Two deterministic machines read a text:

* The word machine has eight states and marks where words start. Texts are laid out as equal chunks;
  each chunk yields a map from every possible entry state to its exit state, the maps compose through a
  parallel prefix scan, and a second sweep marks word starts with the true entry states.
* The merge machine reads a word's bytes. A transition carries the change in the number of tokens that
  encode the bytes read so far, so the sum along a word is its token count. States are compiled when
  first reached: a state holds the last token of the encoding and every vocabulary entry still being
  spelled, with the token that stands before it.

The merge machine rests on a property of BPE: a token sequence is the encoding of its bytes exactly if
each pair of neighbours is the encoding of that pair's bytes."""

from __future__ import annotations

import json

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.llm.common import text_or_empty, with_text_columns

# Input symbols of the word machine, and its states.
LETTER, NUMBER, OTHER, SHORT, LONG, LAST_SPACE, LAST_BLANK, BLANK = range(8)
DONE, LETTERS, NUMBERS, OTHERS, BLANKS, SPACE, ONE_LEFT, TWO_LEFT = range(8)
FIRST = 8  # added to the symbol that opens a text: the machine starts anew
CHUNK = 1024
KNOWN_WORDS, KNOWN_STATES = 1_000_000, 1_000_000


def word_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a word starts here", both indexed by 8 * symbol + state."""
    goes, starts = np.zeros(128, np.uint8), np.zeros(128, bool)
    same = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS}
    for symbol in range(16):
        for state in range(8):
            at, read = (DONE, symbol - FIRST) if symbol >= FIRST else (state, symbol)
            if at in (ONE_LEFT, TWO_LEFT):  # inside 's, 're and the like
                to, new = (DONE if at == ONE_LEFT else ONE_LEFT), False
            elif read in (SHORT, LONG) and at not in (OTHERS, SPACE):
                to, new = (ONE_LEFT if read == SHORT else TWO_LEFT), True
            elif read in (LETTER, NUMBER, OTHER, SHORT, LONG):
                to = same.get(read, OTHERS)
                new = at not in (to, SPACE)
            elif read == BLANK:
                to, new = BLANKS, at != BLANKS
            else:
                to, new = (SPACE if read == LAST_SPACE else DONE), True
            goes[8 * symbol + state], starts[8 * symbol + state] = to, new
    return goes, starts


def kinds() -> np.ndarray:
    """Kind of every code point: LETTER, NUMBER, OTHER or BLANK."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    table = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        for m in regex.finditer(pattern, every):
            a, b = ord(m[0][0]), ord(m[0][-1])
            table[a:b + 1] = kind
    table[0xD800:0xE000] = OTHER
    return table


class TokenCounter:
    """Counts tokens as the tokenizers library does for a byte-level BPE vocabulary file (.json)."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        spelled = byte_spelling()
        self.merges = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.special = [t["content"] for t in vocabulary["added_tokens"]]
        self.splitter = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.goes, self.starts = word_machine()
        self.kinds = kinds()
        self.tokens = list(model["vocab"])
        number = {t: i for i, t in enumerate(self.tokens)}
        self.spelling = [spelled[b] for b in range(256)]
        code = {c: b for b, c in enumerate(self.spelling)}
        self.child: dict[int, int] = {}
        self.entry, self.inner = [-1], [False]
        for t in self.tokens:
            if t in self.special:
                continue
            node = 0
            for c in t:
                key = node << 8 | code[c]
                if key not in self.child:
                    self.child[key] = len(self.entry)
                    self.entry.append(-1)
                    self.inner.append(False)
                self.inner[node] = True
                node = self.child[key]
            self.entry[node] = number[t]
        self.made_of = {a + b: (a, b, i) for (a, b), i in self.merges.items()}
        self.edges: tuple[dict, dict] = {}, {}
        self.pairs: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[tuple, int] = {(-1, ()): 0}
        self.states: list[tuple] = [(-1, ())]
        self.moves: dict[int, tuple[int, int]] = {}
        self.words: dict[str, int] = {}

    def spine(self, token: str, right: bool) -> list[tuple[str, int]]:
        """The parts that lie at one edge of ``token`` while it is merged, and the merge that ends each."""
        known = self.edges[right]
        if (out := known.get(token)) is None:
            if made := self.made_of.get(token):
                part, rank = made[right], made[2]
                inner = self.spine(part, right)
                out = [*inner[:-1], (part, rank), (token, len(self.merges))]
            else:
                out = [(token, len(self.merges))]
            known[token] = out
        return out

    def stand_together(self, left: int, right: int) -> bool:
        """Whether the two tokens are the encoding of their joined bytes: at no time during their own
        merges does a better merge join the parts that touch."""
        if left < 0:
            return True
        if (known := self.pairs.get(left << 20 | right)) is not None:
            return known
        ours, theirs = self.spine(self.tokens[left], True), self.spine(self.tokens[right], False)
        i = j = 0
        good = True
        while True:
            (a, a_ends), (b, b_ends) = ours[i], theirs[j]
            rank = self.merges.get((a, b))
            if rank is not None and rank < a_ends and rank <= b_ends:
                good = False
                break
            if i + 1 == len(ours) and j + 1 == len(theirs):
                break
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1
        self.pairs[left << 20 | right] = good
        return good

    def compile_move(self, state: int, byte: int) -> tuple[int, int]:
        """The transition from ``state`` on ``byte``: next state and change in the number of tokens."""
        last, spelling = self.states[state]
        grown, found = [], None
        for node, before, tokens in (*spelling, (0, last, 0)):
            if (to := self.child.get(node << 8 | byte)) is not None:
                grown.append((to, before, tokens))
                entry = self.entry[to]
                if found is None and entry >= 0 and self.stand_together(before, entry):
                    found = entry, tokens + 1
        entry, change = found
        key = entry, tuple((n, b, t - change) for n, b, t in grown if self.inner[n])
        if (to := self.numbers.get(key)) is None:
            to = self.numbers[key] = len(self.states)
            self.states.append(key)
        move = self.moves[state << 8 | byte] = to, change
        return move

    def count_word(self, word: str) -> int:
        state = total = 0
        for byte in word.encode():
            state, change = self.moves.get(state << 8 | byte) or self.compile_move(state, byte)
            total += change
        return total

    def word_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions where a word starts, by composing the state maps of equal chunks."""
        n = len(symbols)
        lanes = -(-n // CHUNK)
        by_step = np.zeros((lanes, CHUNK), np.uint8)
        by_step.reshape(-1)[:n] = symbols
        by_step = np.ascontiguousarray(by_step.T) * np.uint8(8)
        maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
        for step in by_step:
            maps = self.goes[step[:, None] + maps]
        reach = 1
        while reach < lanes:  # prefix scan: after each round a map covers twice as many chunks
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
            reach *= 2
        state = np.concatenate([[DONE], maps[:-1, DONE]]).astype(np.uint8)
        marks = np.empty((CHUNK, lanes), bool)
        for i, step in enumerate(by_step):
            at = step + state
            marks[i], state = self.starts[at], self.goes[at]
        return np.flatnonzero(marks.T.reshape(-1)[:n])

    def count_batch(self, texts: list[str]) -> list[int]:
        """Number of tokens of every text; special strings inside a text are one token each."""
        if len(self.words) > KNOWN_WORDS or len(self.states) > KNOWN_STATES:
            self.forget()
        totals, parts, owner = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            own = self.splitter.split(text) if self.splitter else [text]
            totals[i] = len(own) - 1
            parts += own
            owner += [i] * len(own)
        lengths = np.array([len(p) for p in parts], np.int64)
        filled = lengths > 0
        if not filled.any():
            return totals.tolist()
        owner, ends = np.array(owner)[filled], np.cumsum(lengths)[filled]
        joined = "".join(parts)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        symbols = self.kinds[points]
        blank = symbols == BLANK
        followed = np.concatenate([~blank[1:], [False]])
        followed[ends - 1] = False
        symbols[blank & followed] = LAST_BLANK
        symbols[blank & followed & (points == ord(" "))] = LAST_SPACE
        quotes = np.flatnonzero(points == ord("'"))
        if len(quotes):
            limit = ends[np.searchsorted(ends, quotes, side="right")]
            for q, end in zip(quotes.tolist(), limit.tolist()):
                if q + 1 < end and joined[q + 1] in "stmd":
                    symbols[q] = SHORT
                elif q + 2 < end and joined[q + 1:q + 3] in ("re", "ve", "ll"):
                    symbols[q] = LONG
        begins = np.concatenate([[0], ends[:-1]])
        symbols[begins] += FIRST
        cuts = self.word_starts(symbols)
        at = cuts.tolist()
        known, counts = self.words, []
        for a, b in zip(at, [*at[1:], len(joined)]):
            word = joined[a:b]
            if (n := known.get(word)) is None:
                n = self.count_word(word)
                if b - a <= 64:
                    known[word] = n
            counts.append(n)
        sums = np.add.reduceat(np.array(counts, np.int64), np.searchsorted(cuts, begins))
        np.add.at(totals, owner, sums)
        return totals.tolist()


def byte_spelling() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: Latin-1's visible
    characters stand for themselves, the others for the code points from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


def count_tokens(df: DataFrame, vocabulary_file: str, column: str = "text", limit: int = 512) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) for every whole text.

    A null text counts as empty (0 tokens). Columns named like the new ones are replaced, others pass
    through; repeated rows stay. The vocabulary file must exist under the same path on every executor."""

    def make():
        with open(vocabulary_file, encoding="utf-8") as f:
            counter = TokenCounter(json.load(f))
        return lambda texts: [counter.count_batch(texts)]

    counted = with_text_columns(df.drop("n_bytes", "over_limit"), column,
                                [T.StructField("n_tokens", T.LongType())], make)
    return counted.withColumns({"n_bytes": F.octet_length(text_or_empty(column)).cast("long"),
                                "over_limit": F.col("n_tokens") > limit})
