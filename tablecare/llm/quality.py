"""Quality rules: repetition and length checks, then divergence from language references.

A text that passes the base checks is compared with its language: the share of
character classes and of common words is set against the mean shares of the
language's own documents, by Jensen-Shannon distance. Symbol-ridden, shouted or
tabular texts lie far from any prose. Distances of short texts are noisy, so the
common words count only from a minimum length on. A language with few documents says
little about its words, so there only the characters count, letters of all scripts as
one class, against the documents of all languages.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import WHITE, text_function, utf8
from tablecare.llm.storage import saved

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_CHARACTER_DISTANCE = 0.3
#: Common words count from so many words on. Chance alone sets a sample of n words
#: apart by about 2 / sqrt(n), so the largest distance shrinks with length.
MIN_WORDS_FOR_DISTANCE = 100
MAX_WORD_DISTANCE = 0.1
WORD_DISTANCE_BY_CHANCE = 2.4
#: From so many documents on, a language is its own reference.
MIN_REFERENCE_DOCS = 30
#: References of so many languages, under 1 KB each, are sent to every task.
BROADCAST_LANGUAGES = 10_000

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = [w.encode() for w in (
    "the of and to in is that for it with as was on are by this from or be an "
    "le la les des et un une est que qui dans pour pas sur avec "
    "der die das und den von zu mit ist nicht ein eine auf für im "
    "el los las del y en por con para se una no su al lo").split()]
_BREAKS, _CONTINUATION = b"\n\x0b\x0c\r", bytes(range(0x80, 0xC0))


def _classes() -> np.ndarray:
    """For each byte value its character class; UTF-8 continuation bytes have none (-1)."""
    kind = np.full(256, 9)
    kind[0x80:0xC0] = -1
    for k, chars in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", _BREAKS,
                               b".,;:?'\"()-", b"!", b"#*$%&|<>@^~=+_/\\`{}[]",
                               range(0xC2, 0xE0))):
        kind[list(chars)] = k
    return kind


_CLASS_OF = _classes()
#: Lower case and the classes of letters outside ASCII.
_LETTERS = [0, 8, 9]
_TO_CLASS = (np.arange(10)[None, :] == _CLASS_OF[:, None]).astype(np.int64)


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that lie in some window of words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0
    for i, w in enumerate(windows):
        if counts[w] > 1:
            covered += i + window - max(i, end)
            end = i + window
    return covered


def measure(text: bytes) -> tuple:
    words = text.split()
    seen: set[bytes] = set()
    repeated_lines = 0
    for line in text.split(b"\n"):
        if line.strip():
            repeated_lines += line in seen
            seen.add(line)
    characters = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _TO_CLASS
    counts = Counter(text.lower().split())
    common = [counts.get(w, 0) for w in COMMON_WORDS]
    return (len(words), len(text.translate(None, WHITE + _CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), repeated_lines, repeated_words(words),
            characters.tolist(), [*common, len(words) - sum(common)])


_MEASURES = pa.struct([("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
                       ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()),
                       ("characters", pa.list_(pa.int64())), ("common_words", pa.list_(pa.int64()))])


def text_measures(text: Column | str) -> Column:
    """A struct of the counts of one text each; a NULL text counts as empty."""
    @text_function("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, characters array<long>, common_words array<long>")
    def measures(column: pa.Array) -> pa.Array:
        names = [f.name for f in _MEASURES]
        return pa.array([dict(zip(names, measure(t))) for t in utf8(column)], _MEASURES)

    return measures(text)


def language_references(measured: DataFrame) -> DataFrame:
    """``(of, docs, reference)``: mean shares of character classes and common words.

    Every language that has a document past the base checks gets a reference, from all of
    these documents alike. Texts without a language make up one more.
    """
    shares = F.concat(_shares("characters"), _shares("common_words"))
    return (measured.where("NOT base_failed").select("lang", F.posexplode(shares).alias("i", "share"))
            .groupBy("lang", "i").agg(F.avg("share").alias("mean"), F.count("*").alias("docs"))
            .groupBy(F.col("lang").alias("of")).agg(
                F.max("docs").alias("docs"),
                F.transform(F.sort_array(F.collect_list(F.struct("i", "mean"))), lambda m: m["mean"]).alias("reference")))


def _shares(counts: str) -> Column:
    total = F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(1))
    return F.transform(counts, lambda x: x / total)


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2, 0 to 1) of two arrays of shares."""
    def part(x: Column, other: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + other))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def _one_letter_class(shares: Column) -> Column:
    """Character shares with all letters in the first class."""
    rest = [shares[i] for i in range(_TO_CLASS.shape[1]) if i not in _LETTERS]
    return F.array(sum((shares[i] for i in _LETTERS), F.lit(0.0)), *rest)


def reference_distances(reference: Column, foreign: Column) -> Column:
    """Distances of ``characters`` and ``common_words`` to a reference, characters first.

    Where the reference is ``foreign``, all letters are one class and the common words have
    no distance. Built-in functions do this, so no second Python worker holds memory.
    """
    n = _TO_CLASS.shape[1]
    own, other = _shares("characters"), F.slice(reference, 1, n)
    characters = F.when(foreign, js_distance(_one_letter_class(own), _one_letter_class(other))).otherwise(
        js_distance(own, other))
    words = F.when(~foreign, js_distance(_shares("common_words"), F.slice(reference, n + 1, len(COMMON_WORDS) + 1)))
    return F.struct(characters.alias("characters"), words.alias("common_words"))


def _judged(measured: DataFrame, references: DataFrame) -> DataFrame:
    """``measured`` with both distances and whether the text is ``near`` its reference."""
    references = saved(references)
    languages = references.count()
    means = (references.select("docs", F.posexplode("reference").alias("i", "mean")).groupBy("i")
             .agg((F.sum(F.col("mean") * F.col("docs")) / F.sum("docs")).alias("mean")).orderBy("i").collect())
    size = _TO_CLASS.shape[1] + len(COMMON_WORDS) + 1
    overall = F.array(*[F.lit(x) for x in [m["mean"] for m in means] or [0.0] * size])
    if languages <= BROADCAST_LANGUAGES:
        references = F.broadcast(references)
    foreign = F.col("lang").isNull() | (F.coalesce("docs", F.lit(0)) < MIN_REFERENCE_DOCS)
    judged = measured.join(references, F.col("lang") == F.col("of"), "left").withColumn("foreign", foreign)
    judged = judged.withColumn("distance", reference_distances(
        F.when(F.col("foreign"), overall).otherwise(F.col("reference")), F.col("foreign")))
    allowed = MAX_WORD_DISTANCE + WORD_DISTANCE_BY_CHANCE / F.sqrt("n_words")
    return judged.withColumn("near", (F.col("distance.characters") <= MAX_CHARACTER_DISTANCE) & (
        F.col("foreign") | (F.col("n_words") < MIN_WORDS_FOR_DISTANCE) | (F.col("distance.common_words") <= allowed)))


def quality_verdicts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     lang: str = "lang") -> DataFrame:
    """One row per document: its counts, both distances, ``base_failed`` and ``kept``.

    NULL, empty and blank texts have no words and fail. Repeated rows get a row
    each; an empty table gives none. In a language with few documents, and without one,
    the characters are held against those of all documents.
    """
    measured = saved(
        docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"),
                    text_measures(F.col(text)).alias("m"))
        .select("doc_id", "lang", "m.*")
        .withColumn("base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words"))))
    return _judged(measured, language_references(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("near")).alias("kept"),
        F.col("distance.characters").alias("character_distance"),
        F.col("distance.common_words").alias("word_distance"))


def keep_good_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        lang: str = "lang") -> DataFrame:
    """The documents whose verdict is ``kept``, with all their columns.

    The rules run on each row's own text, so repeated or missing ids do no harm.
    """
    measured = docs.select(F.struct("*").alias("doc"), F.col(lang).alias("lang"),
                           text_measures(F.col(text)).alias("m")).select("doc", "lang", "m.*").withColumn(
        "base_failed", _base_failed(F.col("n_words"), F.col("n_repeat_words")))
    references = language_references(saved(measured.drop("doc")))
    return _judged(measured.where("NOT base_failed"), references).where("near").select("doc.*")


def _base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)
