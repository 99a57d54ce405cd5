"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Texts are cut where no vocabulary piece can reach across (before a word's leading space marks and
around characters that only exist as bytes). Each distinct cut is encoded once per task: an agenda of
adjacent symbol pairs, ordered by piece score and then position, merges the best pair until none is
left. Every newly encoded cut is compared with the sentencepiece library, a whole Arrow batch's cuts
in one call, and a difference stops the job."""

from __future__ import annotations

import heapq
import re

import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from propwatch.llm.common import with_text_columns

SPACE = "▁"  # the mark that stands for a space inside pieces
CACHED_CUTS = 1_500_000
CACHED_LENGTH = 64


class MergeEncoder:
    """Encodes text with a merge-type SentencePiece model file."""

    def __init__(self, model_file: str):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes: dict[int, int] = {}
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.pieces[piece] = (i, sp.get_score(i))
        if any(SPACE in p.lstrip(SPACE) for p in self.pieces):
            raise ValueError("pieces of this vocabulary span several words")
        if any("\n" in p for p in self.pieces):
            raise ValueError("pieces of this vocabulary span several lines")
        self.joined = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall
        self.lead = sp.encode("\n")  # stands before each cut when the library encodes it alone
        self.known: dict[str, tuple[int, ...]] = {}  # tuples of numbers cost the garbage collector nothing

    def merge(self, symbols: str) -> tuple[int, ...]:
        """Ids of one cut: merge the best-scored adjacent pair, leftmost first, until no pair is a piece."""
        pieces, n = self.pieces, len(symbols)
        part: list[str | None] = list(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda = [(-found[1], i, pair) for i in range(n - 1) if (found := pieces.get(pair := symbols[i:i + 2]))]
        heapq.heapify(agenda)
        while agenda:
            _, left, pair = heapq.heappop(agenda)
            right = after[left]
            if part[left] is None or right >= n or part[left] + part[right] != pair:
                continue  # one of the two has merged with another symbol since
            part[left], part[right] = pair, None
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                if found := pieces.get(longer := pair + part[right]):
                    heapq.heappush(agenda, (-found[1], left, longer))
            if (right := before[left]) >= 0 and (found := pieces.get(longer := part[right] + pair)):
                heapq.heappush(agenda, (-found[1], right, longer))
        ids: list[int] = []
        for p in part:
            if p is not None:
                if found := pieces.get(p):
                    ids.append(found[0])
                elif self.bytes:
                    ids.extend(self.bytes[b] for b in p.encode())
                else:
                    ids.append(self.library.unk_id())
        return tuple(ids)

    def apart(self, cut: str) -> list[str]:
        """Divide a cut between neighbouring characters that no piece holds side by side."""
        joined, start, out = self.joined, 0, []
        for i in range(1, len(cut)):
            if cut[i - 1:i + 1] not in joined:
                out.append(cut[start:i])
                start = i
        return [*out, cut[start:]]

    def learn(self, cuts: set[str]) -> None:
        """Encode cuts not seen before, and compare them with the library in one call."""
        parts = {c: self.apart(c) for c in cuts}
        new = list({p for own in parts.values() for p in own if p not in self.known})
        fresh = {p: self.merge(p) for p in new}
        for p, theirs in zip(new, self.library.encode(["\n" + p for p in new], num_threads=1), strict=True):
            if tuple(theirs) != (*self.lead, *fresh[p]):
                raise ValueError(f"the library encodes {p[:80]!r} differently; is this a merge-type vocabulary?")
        self.known.update(fresh)
        self.known.update((c, tuple(i for p in own for i in self.known[p])) for c, own in parts.items() if len(own) > 1)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Ids of every text, as the library's ``encode`` gives them."""
        known = self.known
        if len(known) > CACHED_CUTS:
            known.clear()
        cuts = [self.cut(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        new = {c for own in cuts for c in own if c not in known}
        self.learn(new)
        out = [[i for c in own for i in known[c]] for own in cuts]
        for c in new:
            if len(c) > CACHED_LENGTH:
                del known[c]
        return out


def encode_and_decode(df: DataFrame, model_file: str, column: str = "text", add_end: bool = True,
                      ids: str = "ids", decoded: str | None = "decoded") -> DataFrame:
    """Add the token ids of every whole text in ``column`` (array of int) and the text they decode to.

    A null text counts as empty: no tokens but the end id. Columns named like the new ones are
    replaced, all others pass through; repeated rows stay. ``decoded=None`` leaves out the decoding.
    The model file must exist under the same path on every executor."""
    fields = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    fields += [T.StructField(decoded, T.StringType())] if decoded else []

    def make():
        encoder = MergeEncoder(model_file)
        end = [encoder.library.eos_id()] if add_end else []

        def work(texts: list[str]) -> list[list]:
            found = [x + end for x in encoder.encode_batch(texts)]
            return [found, *([[encoder.library.decode(x) for x in found]] if decoded else [])]

        return work

    return with_text_columns(df, column, fields, make)
