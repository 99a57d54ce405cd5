"""Aligns the tokens of two tokenizers over the same text.

A byte-level BPE vocabulary (A) and a SentencePiece vocabulary (B) cut a text differently. Where an A token
and a B token both end and the next tokens of both begin with a space, the text can be cut: such anchors
split a document into short windows of token ids. Most windows are single words that come again and again,
so a window's alignment is worked out once per worker and then looked up by its ids.

Linked token pairs are also counted over the whole corpus. A task packs its documents into blocks, each with
a list of the pairs it holds; only these lists are summed up and joined back."""

from __future__ import annotations

import json
from array import array
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propwatch.llm.common import SLICE_BYTES, text_blocks, text_or_empty, written, written_by_block
from propwatch.llm.token_counts import byte_spelling

KNOWN_WINDOWS, LONG_WINDOW = 150_000, 256
BETWEEN = -1  # no token has this id
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
BLOCKS = ("block long, doc_id array<long>, " + ", ".join(f"{m} array<long>" for m in MEASURES) + ", groups array<string>, "
          "sizes array<int>, places array<int>, times array<int>, pairs array<long>, documents array<long>")


class ByteTokens:
    """Encodes with a byte-level BPE vocabulary file (.json); special tokens in a text are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)
        code = {c: b for b, c in byte_spelling().items()}
        special = {t["id"] for t in vocabulary["added_tokens"]}
        entries = {bytes(code[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if i not in special}
        self.bytes = [b""] * (max(chain(entries.values(), special)) + 1)
        for token, i in entries.items():
            self.bytes[i] = token
        self.path, self.slow = path, None
        merged = [vocabulary["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)]
                  for m in vocabulary["model"]["merges"]]
        # Ids in the order of the merges are ranks, and tiktoken then gives the same ids several times faster.
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=entries, special_tokens={}) \
            if merged == sorted(merged) else None

    def encode(self, text: str) -> list[int]:
        if self.fast and len(text) < 1_000_000:
            return self.fast.encode_ordinary(text)
        if self.slow is None:
            self.slow = tokenizers.Tokenizer.from_file(self.path)
            self.slow.encode_special_tokens = True
        return self.slow.encode(text, add_special_tokens=False).ids


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that every SentencePiece id stands for."""
    return [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else
            pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.get_piece_size())]


def align(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> tuple[str, int, bytes]:
    """One window's groups as text, their number, and its links: each the A id * 2**32 + the B id, as 8 bytes."""
    groups, links = [], array("q")
    i = j = a_first = b_first = 0
    a_end, b_end = a_sizes[a[0]], b_sizes[b[0]]
    while True:
        links.append(a[i] << 32 | b[j])
        if a_end < b_end:
            i += 1
            a_end += a_sizes[a[i]]
        elif b_end < a_end:
            j += 1
            b_end += b_sizes[b[j]]
        else:
            i, j = i + 1, j + 1
            groups.append(f"{str(a[a_first:i])[1:-1]}|{str(b[b_first:j])[1:-1]}")
            if i == len(a):
                return ";".join(groups).replace(" ", ""), len(groups), links.tobytes()
            a_first, b_first = i, j
            a_end, b_end = a_end + a_sizes[a[i]], b_end + b_sizes[b[j]]


class Aligner:
    def __init__(self, a_file: str, b_file: str):
        self.a = ByteTokens(a_file)
        self.b = sentencepiece.SentencePieceProcessor(model_file=b_file)
        self.b_bytes = piece_bytes(self.b)
        self.sizes = [[*map(len, t)] for t in (self.a.bytes, self.b_bytes)]
        self.widths = [*map(np.array, self.sizes)]
        self.spaced = [np.array([t.startswith(b" ") for t in ts]) for ts in (self.a.bytes, self.b_bytes)]
        self.known: dict[bytes, tuple[str, int, bytes]] = {}

    def document(self, text: str) -> tuple[int, int, list[tuple[str, int, bytes]]]:
        """Number of A and B tokens, and the aligned windows; nothing where the tokens don't spell the text."""
        spelled = b" " + text.encode()
        a, b = (self.a.encode(" " + text), self.b.encode(text)) if text else ([], [])
        if b"".join(map(self.b_bytes.__getitem__, b)) != spelled:  # A can spell any bytes
            return 0, 0, []
        ids = [np.array(x, np.int32) for x in (a, b)]
        starts = [np.cumsum(w[x]) - w[x] for w, x in zip(self.widths, ids)]
        anchors = np.intersect1d(*[s[m[x]] for s, m, x in zip(starts, self.spaced, ids)], assume_unique=True)
        cuts = np.concatenate([[0], anchors[anchors > 0]])
        (i, a_in), (j, b_in) = ((f, np.diff(f, append=len(x))) for f, x in
                                zip([np.searchsorted(s, cuts) for s in starts], ids))
        # The ids in the order of the windows: each window's A ids, a mark, and its B ids.
        own, mixed = np.arange(len(cuts)), np.full(len(a) + len(b) + len(cuts), BETWEEN, np.int32)
        mixed[np.arange(len(a)) + np.repeat(own + j, a_in)] = ids[0]
        mixed[np.arange(len(b)) + np.repeat(own + 1 + i + a_in, b_in)] = ids[1]
        packed, ends = mixed.tobytes(), (4 * np.append(own + i + j, len(mixed))).tolist()
        keys = [packed[p:q] for p, q in pairwise(ends)]
        windows = [*map(self.known.get, keys)]
        if None in windows:
            i, j = [*i.tolist(), len(a)], [*j.tolist(), len(b)]
            for w, found in enumerate(windows):
                if found is None:
                    windows[w] = self.window(keys[w], a[i[w]:i[w + 1]], b[j[w]:j[w + 1]])
        return len(a), len(b), windows

    def window(self, key: bytes, a: list[int], b: list[int]) -> tuple[str, int, bytes]:
        """Aligns a window, unless it was met before."""
        if (found := self.known.get(key)) is None:
            found = align(a, b, *self.sizes)
            if len(key) <= LONG_WINDOW:
                if len(self.known) >= KNOWN_WINDOWS:
                    self.known.clear()
                self.known[key] = found
        return found


@lru_cache(maxsize=1)
def aligner_of(a_file: str, b_file: str) -> Aligner:
    """A worker's aligner: its vocabularies and known windows serve all tasks that the worker runs."""
    return Aligner(a_file, b_file)


def align_documents(documents: DataFrame, a_file: str, b_file: str, key: str = "doc_id") -> DataFrame:
    """Aligns every text's A and B tokens; one result row per row.

    A reads a space and the text, B the text, to which it adds a space itself. Columns: ``doc_id``; ``n_a``
    and ``n_b`` tokens; ``n_groups``, the shortest runs of tokens that cover the same bytes; ``n_links``, pairs of
    overlapping tokens; ``n_best``, links whose pair is in more documents than any other pair of its A token,
    ties included; ``count_sum``, the documents that hold a link's pair, summed over links; ``groups``, such as
    ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a vocabulary can't spell exactly, have no tokens.
    Repeated rows count as documents each; other columns are ignored."""

    def pack(batches):
        aligner = aligner_of(a_file, b_file)
        for block, rows in text_blocks(batches, SLICE_BYTES):
            measures, groups, pairs, times = [], [], [], []
            for text in rows.column("text").to_pylist():
                n_a, n_b, windows = aligner.document(text or "")
                links = np.frombuffer(b"".join([w[2] for w in windows]), np.int64)
                measures.append((n_a, n_b, sum(w[1] for w in windows), len(links)))
                groups.append(";".join(w[0] for w in windows))
                own, n = np.unique(links, return_counts=True)
                pairs.append(own)
                times.append(n)
            listed, places, held_by = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            lists = [(rows.column("doc_id").to_pylist(), pa.int64()), *[(m, pa.int64()) for m in zip(*measures)],
                     (groups, pa.string()), ([*map(len, pairs)], pa.int32()), (places.astype(np.int32), pa.int32()),
                     (np.concatenate(times).astype(np.int32), pa.int32()), (listed, pa.int64()), (held_by, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *[pa.array([v], pa.list_(t)) for v, t in lists]],
                                             names=["block", "doc_id", *MEASURES, "groups", "sizes", "places", "times",
                                                    "pairs", "documents"])

    def weigh(block: pa.Table, counts: pa.Table) -> pa.Table:
        flat = {c: block.column(c).combine_chunks().flatten() for c in block.column_names if c != "block"}
        known = np.zeros((2, counts.num_rows), np.int64)
        place = counts.column("place").to_numpy()
        known[0, place], known[1, place] = counts.column("best").to_numpy(), counts.column("documents").to_numpy()
        links = known[:, flat["places"].to_numpy()] * flat["times"].to_numpy()
        upto = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(links, axis=1)], axis=1)
        ends = np.cumsum(flat["sizes"].to_numpy())
        n_best, count_sum = upto[:, ends] - upto[:, ends - flat["sizes"].to_numpy()]
        return pa.table([flat["doc_id"], *[flat[m] for m in MEASURES], pa.array(n_best), pa.array(count_sum), flat["groups"]],
                        names=["doc_id", *MEASURES, "n_best", "count_sum", "groups"])

    docs = documents.select(F.col(key).cast("long").alias("doc_id"), text_or_empty().alias("text"))
    blocks = written_by_block(docs.mapInArrow(pack, BLOCKS), "aligned-blocks")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p")).select(
        "block", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    of_a = Window.partitionBy(F.shiftright("pair", 32))
    totals = held.groupBy("pair").agg(F.sum("documents").alias("documents")).withColumn(
        "best", (F.col("documents") == F.max("documents").over(of_a)).cast("long"))
    counts = held.drop("documents").join(written(totals, "aligned-pairs").hint("merge"), "pair").select(
        F.col("block").alias("in_block"), "place", "documents", "best")
    return blocks.drop("pairs", "documents").groupBy("block").cogroup(counts.groupBy("in_block")).applyInArrow(
        weigh, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES) + ", n_best long, count_sum long, groups string")
