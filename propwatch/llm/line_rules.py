"""Quality rules on words and lines, with line frequencies across documents.

A line that many distinct documents of a host share is a template: a menu, a licence note, a banner.
Such lines are removed, and a document that mostly consists of them is rejected. Equal texts count once.

Copies of one document, changed here and there, share their lines without these being templates. Where such
copies haven't been removed yet, a line can be counted in unrelated documents only: those that bring text of
their own, a line of which no sampled phrase stands in an earlier document. A changed word leaves most phrases
of its line as they were, so of many copies only the first counts."""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propwatch.llm.common import shuffled, text_or_empty, with_text_columns, written

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PHRASES = 4  # sampled per line
OWN_WORDS = 4  # fewer new words may be a changed short line of a copy
BLANKS = " \t\n\x0b\x0c\r"


def measure(text: str) -> tuple[int, int, int, int, int]:
    """The values of ``MEASURES`` for one text. Words are runs of anything but ASCII white space."""
    words = [w.decode() for w in text.encode().split()]
    lines = [x for x in text.split("\n") if x.strip(BLANKS)]
    windows = list(zip(words, words[1:], words[2:]))
    distinct, repeated = len(set(windows)), 0
    if distinct < len(windows):
        seen: dict[tuple, int] = {}
        for w in windows:
            seen[w] = seen.get(w, 0) + 1
        reach = 0  # words before this position are already counted
        for i, w in enumerate(windows):
            if seen[w] > 1:
                repeated += i + 3 - max(i, reach)
                reach = i + 3
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in SYMBOLS), len(lines) - len(set(lines)),
            repeated)


def sample_phrases(text: str) -> tuple[list[int], list[int]]:
    """Hashes of the sampled phrases of all lines, without regard to case and digits, and the place of each.

    Equal phrases are sampled alike in every text. A place names the line, its number of phrases and its
    number of words (at most ``OWN_WORDS``) in one number: see ``unrelated_texts``."""
    phrases, places, seen = [], [], set()
    for i, line in enumerate(dict.fromkeys(re.sub("[0-9]+", "0", text.lower()).split("\n"))):
        words = line.split()
        width = min(5, len(words) // 2) if len(words) > 3 else max(1, len(words))
        found = {xxhash.xxh64_intdigest(" ".join(words[j:j + width])) >> 1 for j in range(len(words) - width + 1)}
        new = [x for x in sorted(found)[:PHRASES] if x not in seen]
        seen.update(new)
        phrases += new
        places += [i * 64 + len(new) * 8 + min(len(words), OWN_WORDS)] * len(new)
    return phrases, places


def unrelated_texts(texts: DataFrame) -> DataFrame:
    """``host`` and ``text_hash`` of the texts with lines of their own: all phrases of such a line stand in no
    text of the host that comes earlier (by hash)."""
    first = (texts.select("host", "text_hash", F.explode(F.arrays_zip("phrases", "places")).alias("x"))
             .groupBy("host", "x.phrases").agg(F.min(F.struct("text_hash", "x.places")).alias("first")))
    lines = (first.groupBy("host", "first.text_hash", "first.places").agg(F.count("*").alias("n"))
             .where(F.col("n") == F.shiftright("places", 3) % 8))
    return (lines.groupBy("host", "text_hash").agg(F.sum(F.col("places") % 8).alias("words"))
            .where(F.col("words") >= OWN_WORDS).select("host", "text_hash"))


def line_key(line: Column) -> Column:
    """Hash of a line without regard to case, digits and the amount of white space; null for a blank line."""
    plain = F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\s+", " "), "[0-9]+", "0"))
    return F.when(plain != "", F.xxhash64(plain))


def lines_of(column: str) -> Column:
    return F.split(text_or_empty(column), "\n", -1)


def judge(documents: DataFrame, column: str = "text", host: str = "source", key: str = "doc_id",
          least_words: int = 50, most_documents: int = 20, unrelated_only: bool = False) -> DataFrame:
    """One row per document: ``key``, the measures, ``base_failed``, ``kept``, ``template_lines`` (hashes of
    the lines to remove) and ``text_hash``.

    ``base_failed``: under ``least_words`` words, or over half of them inside repeated 3-word windows.
    A line is a template where over ``most_documents`` different texts of one host hold it, each counted once
    however often the line stands in it; with ``unrelated_only``, changed copies of a text count once too.
    ``kept`` is false if the base rules fail or template lines hold over
    half of a document's characters. Null texts are empty (and fail); null hosts form one host; repeated
    rows are judged alike."""
    fields = [T.StructField(m, T.LongType()) for m in MEASURES]
    if unrelated_only:
        fields += [T.StructField("phrases", T.ArrayType(T.LongType())), T.StructField("places", T.ArrayType(T.IntegerType()))]
    found = F.filter(F.transform(lines_of(column), lambda x: F.struct(line_key(x).alias("line"),
                                                                      F.length(x).alias("size"))),
                     lambda x: x["line"].isNotNull())
    body = documents.select(F.col(key).alias("key"), F.col(host).alias("host"), F.xxhash64(column).alias("text_hash"),
                            found.alias("lines"), F.col(column).alias("body"))
    rows = written(with_text_columns(body, "body", fields, lambda: lambda texts: list(zip(
        *[(*measure(t), *(sample_phrases(t) if unrelated_only else ())) for t in texts])), keep_text=False), "line-rules-documents")
    held = rows.select("key", "text_hash", "host", F.explode(F.array_distinct("lines.line")).alias("line"))

    def among(lines: DataFrame, chosen: DataFrame, name: str) -> DataFrame:
        """The ``chosen`` lines of every document that holds any."""
        chosen = chosen.where(F.col("n") > most_documents).select(F.col("host").alias("at"), F.col("line").alias("template"))
        return (lines.join(written(chosen, name), (F.col("line") == F.col("template")) & F.col("host").eqNullSafe(F.col("at")))
                .groupBy(F.col("key").alias("of"), F.col("text_hash").alias("of_hash"), F.col("host").alias("of_host"))
                .agg(F.collect_set("line").alias("template_lines")))

    same = (F.col("key").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash"))
            & F.col("host").eqNullSafe(F.col("of_host")))
    if unrelated_only:
        # Only lines that stand often enough can be templates, and only the texts around them matter.
        common = written(among(held, held.groupBy("host", "line").agg(F.count("*").alias("n")), "line-rules-common"),
                         "line-rules-holders")
        unrelated = unrelated_texts(rows.join(shuffled(common), same).select("host", "text_hash", "phrases", "places"))
        held = common.select(F.col("of").alias("key"), F.col("of_hash").alias("text_hash"), F.col("of_host").alias("host"),
                             F.explode("template_lines").alias("line"))
        counted = held.select("host", "text_hash", "line").distinct().join(
            shuffled(unrelated.select(F.col("host").alias("h"), F.col("text_hash").alias("t"))),
            (F.col("text_hash") == F.col("t")) & F.col("host").eqNullSafe(F.col("h")))
    else:
        counted = held.select("host", "text_hash", "line").distinct()
    counted = counted.groupBy("host", "line").agg(F.count("*").alias("n"))
    removed = among(held, counted, "line-rules-templates")
    out = rows.join(shuffled(removed), same, "left")
    template = F.coalesce("template_lines", F.array().cast("array<bigint>"))
    count = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, x: a + x["size"])
    lost = count(F.filter("lines", lambda x: F.array_contains(template, x["line"])))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return out.select(F.col("key").alias(key), *MEASURES, failed.alias("base_failed"),
                      (~failed & (2 * lost <= count(F.col("lines")))).alias("kept"),
                      template.alias("template_lines"), "text_hash", F.col("host").alias("host"))


def keep_good(documents: DataFrame, column: str = "text", host: str = "source", key: str = "doc_id") -> DataFrame:
    """The documents that ``judge`` keeps, with their template lines removed and all columns as before.

    Copies may still be among the documents, so only unrelated ones make a line a template."""
    verdicts = judge(documents, column, host, key, unrelated_only=True).where("kept").select(
        F.col(key).alias("_key"), F.col("host").alias("_host"), F.col("text_hash").alias("_hash"),
        F.col("template_lines").alias("_lines")).distinct()
    same = (F.col(key).eqNullSafe(F.col("_key")) & F.col(host).eqNullSafe(F.col("_host"))
            & (F.xxhash64(column) == F.col("_hash")))
    good = F.filter(lines_of(column), lambda x: ~F.coalesce(F.array_contains("_lines", line_key(x)), F.lit(False)))
    text = F.when(F.size("_lines") > 0, F.array_join(good, "\n")).otherwise(F.col(column))
    verdicts = shuffled(written(verdicts, "line-rules-kept"))
    return documents.join(verdicts, same).withColumn(column, text).select(documents.columns)
