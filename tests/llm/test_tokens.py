"""Both tokenizers against the public libraries, on odd texts and on random strings."""

import json
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from propwatch.llm.pieces import MergeEncoder, encode_and_decode
from propwatch.llm.token_counts import CHUNK, TokenCounter, count_tokens

PARTS = ["a", "s", "'", " ", "\n", "\t", "re", "ll", "1", "!", "é", " the", "  ", "<|endoftext|>", " ", "中", "😀", "▁"]


@pytest.fixture(scope="module")
def texts():
    draws = random.Random(5)
    return ["", " ", "'s", "a" * (3 * CHUNK + 1), *["".join(draws.choices(PARTS, k=draws.randrange(80))) for _ in range(1500)]]


def test_counts_equal_the_library(texts, tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(json.load(open(path, encoding="utf-8"))).count_batch(texts) == want


def test_ids_equal_the_library(texts, tokenizers_folder):
    encoder = MergeEncoder(os.path.join(tokenizers_folder, "piece_bpe_32k.model"))
    assert encoder.encode_batch(texts) == encoder.library.encode(texts)


def test_odd_documents(odd_documents, no_documents, tokenizers_folder):
    model = os.path.join(tokenizers_folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in encode_and_decode(odd_documents, model).collect():
        assert r.ids == library.encode(r.text or "", add_eos=True) and r.decoded == library.decode(r.ids)
    vocabulary = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    tokens = Tokenizer.from_file(vocabulary)
    for r in count_tokens(odd_documents, vocabulary).collect():
        assert r.n_tokens == len(tokens.encode(r.text or "", add_special_tokens=False).ids)
        assert r.n_bytes == len((r.text or "").encode()) and r.over_limit == (r.n_tokens > 512)
    assert encode_and_decode(no_documents, model).count() == count_tokens(no_documents, vocabulary).count() == 0


def test_last_stage_decodes_its_ids(spark, odd_documents, tokenizers_folder):
    documents = odd_documents.where("doc_id = 2")
    rows = corpus_pipeline.encoding(spark, documents, "").collect()
    assert len(rows) == 2 and all(r.ids and r.decoded == r.text for r in rows)
