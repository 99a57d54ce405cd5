"""Token alignment against a plain version that looks at every byte, with the tokenizers' own libraries."""

import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from propwatch.llm import alignment
from propwatch.llm.token_counts import byte_spelling

from helpers import rows_of


def plain_alignment(texts, a_file, b_file):
    a = Tokenizer.from_file(a_file)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=b_file)
    code = {c: n for n, c in byte_spelling().items()}
    documents = []
    for text in texts:
        ids = ([], [])
        if text:
            ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        spelled = [[bytes(code[c] for c in a.id_to_token(i)) for i in ids[0]],
                   [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
                    for i in ids[1]]]
        if not text or any(b"".join(s) != (" " + text).encode() for s in spelled):
            documents.append(([], [], [], Counter()))
            continue
        owner = [[n for n, token in enumerate(s) for _ in token] for s in spelled]
        touching = sorted(set(zip(*owner)))
        ends = [{sum(map(len, s[:n + 1])) for n in range(len(s))} for s in spelled]
        shared = sorted(ends[0] & ends[1])
        groups, start = [], 0
        for end in shared:
            groups.append("|".join(",".join(str(i[n]) for n in sorted(set(o[start:end]))) for i, o in zip(ids, owner)))
            start = end
        documents.append((ids[0], ids[1], groups, Counter((ids[0][x], ids[1][y]) for x, y in touching)))
    held = Counter(pair for d in documents for pair in d[3])
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    return [(len(x), len(y), len(g), sum(links.values()), sum(n for p, n in links.items() if held[p] == best[p[0]]),
             sum(n * held[p] for p, n in links.items()), ";".join(g)) for x, y, g, links in documents]


def test_alignment_equals_plain_version(spark, tokenizers_folder):
    files = [os.path.join(tokenizers_folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    draws = random.Random(5)
    parts = ["the", " the", "  ", "\n", "naïve", "Größe", "日本", "🙂", "1234567", "don't", "▁", "<|endoftext|>", "<0x41>", "</s>",
             "\t", "\0", "internationalisation", " a", ".", "..."]
    texts = [None, "", " ", "plain words, plain words", "plain words, plain words",
             *["".join(draws.choices(parts, k=draws.randrange(1, 30))) for _ in range(150)]]
    rows = [(i if i != 4 else 3, t, -1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_a int").repartition(3)
    found = alignment.align_documents(documents, *files)
    expected = plain_alignment(texts, *files)
    assert rows_of(found) == Counter((i, *e) for (i, _, _), e in zip(rows, expected))
    assert any(e[0] == 0 for e in expected[5:]) and sum(e[0] > 0 for e in expected) > 50
    assert alignment.align_documents(documents.limit(0), *files).count() == 0


def test_long_texts_align(spark, tokenizers_folder, odd_documents):
    files = [os.path.join(tokenizers_folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    rows = alignment.align_documents(odd_documents, *files).collect()
    assert len(rows) == odd_documents.count()
    assert next(r for r in rows if r.doc_id == 7).n_groups > 1
