"""The whole corpus pipeline on small documents."""

import numpy as np

import corpus_pipeline


def test_documents_through_all_stages(spark, tmp_path):
    draws = np.random.default_rng(21)
    words = lambda n: ["".join(chr(97 + c) for c in draws.integers(0, 26, 6)) for _ in range(n)]
    menu = " ".join(words(9))
    texts = {i: f"{menu}\n{' '.join(words(80))}" for i in range(40)}
    texts[7] += "\nwrite to jo.doe@mail.example.com"  # an address made up for the test
    rows = [(i, text, "site") for i, text in texts.items()]
    rows += [(100 + i, texts[3], "site") for i in range(5)]  # copies
    rows += [(200, "too short", "site"), (201, None, "site"), (202, "", None), (203, "again and again " * 40, "site")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    done = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in done} == set(range(40))
    assert all(menu not in r.text and r.decoded == r.text and len(r.ids) > 80 for r in done)
    assert "jo.doe" not in next(r.text for r in done if r.doc_id == 7)


def test_no_documents_and_odd_ones(spark, tmp_path, odd_documents, no_documents):
    odd_documents.write.parquet(f"{tmp_path}/odd/documents.parquet")
    no_documents.write.parquet(f"{tmp_path}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/odd").collect()}
    assert kept and kept <= {1, 2, 6}
