"""Quality rules, grades, mixing and pseudonyms."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from propwatch.llm import grades, line_rules, mixing, pseudonyms


def test_measures():
    assert line_rules.measure("a b c\n a b c #") == (7, 7, 1, 0, 6)
    assert line_rules.measure("x\nx\n\n\nx") == (3, 3, 0, 2, 0)
    assert line_rules.measure("") == (0, 0, 0, 0, 0)


def test_template_lines_go_but_copies_stay(spark):
    word = lambda *n: "-".join("".join(chr(97 + int(c)) for c in str(x)) for x in n)  # digits count as equal
    own = lambda i: "\n".join(" ".join(word(i, j, k) for k in range(20)) for j in range(4))
    menu = " ".join(f"Menu{i}" for i in range(60))
    docs = [(i, f"{menu}\n{own(i)}", "site") for i in range(30)] + [(i, f"{menu}\nshort {i}", "site") for i in range(30, 40)]
    docs += [(i, own(7777), "site") for i in range(100, 160)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_rules.keep_good(table).collect()}
    assert set(kept) == set(range(30)) | set(range(100, 160))
    assert kept[3] == own(3) and kept[100] == own(7777)


def test_templates_on_pages_with_little_else(spark):
    draws = np.random.default_rng(3)
    words = lambda n: ["".join(chr(97 + c) for c in draws.integers(0, 26, 6)) for _ in range(n)]
    line = lambda n: " ".join(words(n))
    menu, banner = [line(5) for _ in range(20)], line(6)
    docs = [(i, "\n".join([*menu, line(8), line(8)]), "pages") for i in range(200)]
    docs += [(i, "\n".join([banner, line(40), banner, line(40), banner]), "banners") for i in range(200, 240)]
    article = [words(30) for _ in range(5)]
    for i in range(300, 600):  # copies of one article with two changed words each
        copy = [list(x) for x in article]
        for at in draws.integers(0, 150, 2):
            copy[at // 30][at % 30] = words(1)[0]
        docs.append((i, "\n".join(map(" ".join, copy)), "copies"))
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    got = {r.doc_id: r for r in line_rules.judge(table, unrelated_only=True).collect()}
    assert all(len(got[i].template_lines) == 20 and not got[i].kept for i in range(200))
    assert all(len(got[i].template_lines) == 1 and got[i].kept for i in range(200, 240))
    assert all(not got[i].template_lines and got[i].kept for i in range(300, 600))


def test_lines_are_counted_in_distinct_documents(spark):
    draws = np.random.default_rng(12)
    shared = [" ".join("".join(chr(97 + c) for c in draws.integers(0, 26, 5)) for _ in range(9)) for _ in range(60)]
    odds = 1 / np.arange(1, 61)
    docs = []
    for i in range(600):
        lines = [shared[j].upper() if i % 5 == 0 else shared[j] for j in draws.choice(60, 7, p=odds / odds.sum())]
        own = " ".join("".join(chr(97 + c) for c in draws.integers(0, 26, 7)) for _ in range(int(draws.integers(1, 40))))
        docs.append((i, "\n".join([*lines, own]), [None, "a", "b"][int(draws.integers(0, 3))]))
    docs += [(1000 + i, "\n".join(shared[-8:]), "c") for i in range(40)]  # equal texts count once
    holders = {}
    for _, text, host in docs:
        for line in text.split("\n"):
            holders.setdefault((host, line.lower()), set()).add(text)
    got = {r.doc_id: r for r in line_rules.judge(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()}
    verdicts = set()
    for i, text, host in docs:
        lines = text.split("\n")
        lost = sum(len(x) for x in lines if len(holders[host, x.lower()]) > 20)
        n_words, *_, repeated = line_rules.measure(text)
        kept = n_words >= 50 and 2 * repeated <= n_words and 2 * lost <= sum(map(len, lines))
        assert got[i].kept == kept
        verdicts.add((got[i].base_failed, kept))
    assert verdicts == {(True, False), (False, False), (False, True)}


def test_rules_on_odd_documents(odd_documents, no_documents):
    assert line_rules.judge(odd_documents).count() == odd_documents.count()
    assert {r.doc_id for r in line_rules.keep_good(odd_documents).collect()} == {1, 2, 6}
    assert line_rules.judge(no_documents).count() == line_rules.keep_good(no_documents).count() == 0


def test_cube_keeps_both_balances():
    draws = np.random.default_rng(4)
    size, chance = draws.integers(1, 900, 3000).astype(float), np.full(3000, 0.37)
    out = mixing.fly(chance, size, np.random.default_rng(0))
    assert ((out > 0) & (out < 1)).sum() <= 2
    assert abs(out.sum() - chance.sum()) < 1e-6 and abs((out * size).sum() - (chance * size).sum()) < 1e-3
    landed = mixing.fly(chance, size, np.random.default_rng(0), land=True)
    assert set(landed) == {0, 1} and abs((landed * size).sum() - (chance * size).sum()) < 1000


def test_sources_reach_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK", 100)  # several levels of blocks
    rows = [(i, "w " * (1 + i % 50), f"s{i % 3}" if i < 3000 else "tiny") for i in range(3010)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(table)
    by = {r[0]: r for r in got.groupBy("target").agg(F.sum("taken"), F.first("source_size")).collect()}
    assert len(by) == 4 and all(abs(r[1] - target) <= 60 for target, r in by.items())
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, mixing.mix(table.repartition(7)).collect()))


def test_rows_without_key_take_their_own_copies(spark):
    rows = [(None, f"{'w ' * 9}{i if i % 3 else 'same'}", f"s{i % 2}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.source: r["count"] for r in mixing.repeat_documents(table).groupBy("source").count().collect()}
    assert abs(got["s0"] - 600 * 5 / 7) <= 3 and abs(got["s1"] - 600 * 2 / 7) <= 3


def test_mix_of_odd_documents(odd_documents, no_documents):
    assert mixing.mix(odd_documents).count() == odd_documents.count()
    assert mixing.repeat_documents(odd_documents).columns == odd_documents.columns
    assert mixing.mix(no_documents).count() == 0


# Personal data made up for the test; the second card number fails its check digit.
PRIVATE = "mail jo.doe@mail.example.com, card 4111 1111 1111 1111 or 4111111111111112, +1 (212) 555-0100, 10.2.3.4, " \
          "DE89 3704 0044 0532 0130 00, born 1980-02-29, paid 31/12/1999, 2024-13-45"


def test_pseudonyms_are_valid_and_linked(spark, odd_documents, no_documents):
    table = spark.createDataFrame([(1, PRIVATE), (2, "again 4111-1111-1111-1111"), (3, None), (4, "none here 12")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(table, "k").collect()}
    new = got[1].text
    for old in ("jo.doe", "4111 1111 1111 1111", "555-0100", "10.2.3.4", "0532", "1980-02-29", "31/12/1999"):
        assert old not in new
    assert "4111111111111112" in new and "2024-13-45" in new and got[1].n_pseudonyms == 7
    card = new.split("card ")[1][:19]
    assert got[2].text == "again " + card.replace(" ", "-") and spark.sql(f"SELECT luhn_check('{card.replace(' ', '')}')").first()[0]
    bank = new.split("DE")[1][:25].replace(" ", "")[:20]
    assert int(bank[2:] + "1314" + bank[:2]) % 97 == 1
    assert got[3].text is None and got[4].text == "none here 12" and got[4].n_pseudonyms == 0
    assert pseudonyms.pseudonymise(odd_documents, "k").count() == odd_documents.count()
    assert pseudonyms.pseudonymise(no_documents, "k").count() == 0


# Personal data made up for the test: each value stands beside another number or word.
NEIGHBOURS = [("4111 1111 1111 1111", " 12/26"), ("4111111111111111", " 737"), ("ES91 2100 0418 4502 0005 1332", " BIC X"),
              ("+1 (743) 555-3824", " 2024"), ("4111 1111 1111 1111", " 10 or so")]


def test_pseudonyms_beside_other_numbers(spark):
    rows = [(i, f"{before}{value}{after}", value) for i, (value, after) in enumerate(NEIGHBOURS) for before in ("", "12 ", "1234 ")]
    table = spark.createDataFrame(rows, "doc_id long, text string, alone string")
    alone = pseudonyms.pseudonymise(table, "k", "alone", None)
    for (i, text, value), new, own in zip(rows, pseudonyms.pseudonymise(table, "k").collect(), alone.collect()):
        assert own.alone != value and new.text == text.replace(value, own.alone) and new.n_pseudonyms == 1
    two = [(1, "4111 1111 1111 1111 5500 0000 0000 0004 10.2.3.4 1980-02-29")]
    new = pseudonyms.pseudonymise(spark.createDataFrame(two, "doc_id long, text string"), "k").first()
    assert new.n_pseudonyms == 4 and not any(x in new.text for x in ("1111 1111", "0000 0004", "10.2.3.4", "1980-02-29"))


def test_ordinary_numbers_stay(spark):
    draws = np.random.default_rng(9)
    years = [" ".join(str(y + k) for k in range(8)) for y in range(1900, 2090)]
    tables = [" ".join(map(str, 10 ** draws.uniform(0, 7, 40) // 1 * 1)).replace(".0", "") for _ in range(200)]
    rows = list(enumerate(years + tables))
    new = pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()
    assert all(r.text == text for r, (_, text) in zip(new, rows[:len(years)]))
    assert sum(r.text != text for r, (_, text) in zip(new[len(years):], rows[len(years):])) <= 2


def luhn(digits):
    """``digits`` with its check digit."""
    total = sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits))))
    return digits + str(-total % 10)


def test_cards_of_every_length_in_a_run(spark):
    # Card numbers made up for the test, with valid check digits.
    cards = [luhn(("4" + "0123456789" * 2)[:n - 1]) for n in range(13, 20)]
    grouped = lambda c, *sizes: " ".join(c[sum(sizes[:i]):sum(sizes[:i + 1])] for i in range(len(sizes)))
    cards += [grouped(cards[3], 4, 4, 4, 4), grouped(luhn("37828224631000"), 4, 6, 5), grouped(luhn("3056930902590"), 4, 6, 4)]
    rows = [(i, f"{a}{c}{b}", c) for i, (a, c, b) in enumerate(
        (a, c, b) for c in cards for a in ("", "17 ", "1999 2001 ", "123456 ") for b in ("", " 7", " 2024 1"))]
    table = spark.createDataFrame(rows, "doc_id long, text string, alone string")
    alone = pseudonyms.pseudonymise(table, "k", "alone", None).collect()
    for (_, text, card), new, own in zip(rows, pseudonyms.pseudonymise(table, "k").collect(), alone):
        assert own.alone != card and new.text == text.replace(card, own.alone), text


def test_long_texts_of_addresses_and_numbers(spark):
    draws = np.random.default_rng(2)
    texts = ["x@" + "a." * 20_000 + "com", "x@" + "a." * 400_000, " ".join(map(str, draws.integers(0, 10_000_000, 150_000))),
             "4111 1111 1111 1111 " * 5_000, "4111111111111111" * 50_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    start = time.monotonic()
    new = [r.text for r in pseudonyms.pseudonymise(table, "k").collect()]
    assert time.monotonic() - start < 90
    assert new[0].endswith("@example.org") and "4111 1111" not in new[3] and new[4] == texts[4]


def test_digits_are_permuted_one_to_one(spark):
    out = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t")).distinct()
    assert out.count() == 1000


def test_grades_on_held_out_documents(spark, odd_documents, no_documents):
    draws = np.random.default_rng(6)
    words = {0: ["bad", "junk"], 1: ["fair"], 2: ["fine", "good"]}
    rows = [(i, " ".join([*draws.choice(words[i % 3], 4), *[f"w{x}" for x in draws.integers(0, 300, 30)]]), i % 3) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = grades.fit_grades(table.drop("grade"), table.where("doc_id < 600"))
    assert (np.diff(model.thresholds) >= 0).all()
    out = grades.grade_documents(table.where("doc_id >= 600"), model).collect()
    assert np.mean([round(r.expected_grade) == r.grade for r in out]) > 0.95
    assert grades.grade_documents(odd_documents, model).count() == odd_documents.count()
    assert grades.grade_documents(no_documents, model).count() == 0
    with pytest.raises(ValueError):
        grades.fit_grades(no_documents, table)
