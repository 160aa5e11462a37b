"""Groups of spelling variants: words that one inserted, deleted or replaced letter separates.

A bit-sliced position index holds, for every position and letter, the set of words with
that letter there, one bit a word. A query word is read letter by letter, and a few
operations on whole sets keep track of all words of the index at once: those that agree
so far, and those with one error so far. After an error that shifts the rest of the
word by one position, the letters are looked up one position further or back.

Two words with one error share their first or their last half, so the vocabulary is cut
into blocks of words with an equal half, and each block has its own index. A pair is
counted in one block only. In a block that is larger than an index may be, words are
dealt to several indexes, and every word of the block queries each of them.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecare.llm.storage import saved

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that one index holds at most.
INDEX_WORDS = 1 << 14


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``(word, n)``: how often each word of the texts occurs, A-Z in lower case.

    NULL and empty texts have no words; texts are taken whole.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))
    counts = (runs.where(F.char_length("word") >= least_letters)
              .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n")))
    return counts.where(F.col("n") >= least_count)


class PositionIndex:
    """Bit-sliced index of a list of words; bit ``i`` of a set stands for word ``i``."""

    def __init__(self, words: list[str]):
        self.all = (1 << len(words)) - 1
        letters, lengths = defaultdict(list), defaultdict(list)
        for i, word in enumerate(words):
            lengths[len(word)].append(i)
            for place in enumerate(word):
                letters[place].append(i)
        self.at = {place: _bits(members) for place, members in letters.items()}
        self.of_length = {length: _bits(members) for length, members in lengths.items()}

    def near(self, word: str, lengths: Iterable[int], apart: int | None = None) -> int:
        """The set of indexed words of the given lengths that are one error from ``word``.

        With ``apart``, words that have their first ``apart`` letters in common with it
        are left out.
        """
        at = self.at
        same = longer = self.all  # no error yet; the indexed word has one letter more
        replaced = shorter = same_start = 0
        for i, letter in enumerate(word):
            if i == apart:
                same_start = same
            here = at.get((i, letter), 0)
            shorter = shorter & at.get((i - 1, letter), 0) | same
            replaced = replaced & here | same & ~here
            same &= here
            longer = longer & at.get((i + 1, letter), 0) | same
        if apart == len(word):
            same_start = same
        found = {len(word): replaced, len(word) + 1: longer, len(word) - 1: shorter}
        near = 0
        for length in lengths:
            near |= found[length] & self.of_length.get(length, 0)
        return near & ~same_start


def _bits(members: list[int]) -> int:
    """The set of the given ascending numbers."""
    data = bytearray(members[-1] // 8 + 1)
    for i in members:
        data[i >> 3] |= 1 << (i & 7)
    return int.from_bytes(data, "little")


def _blocks(words: DataFrame) -> DataFrame:
    """Every word under each half that a near word can share with it.

    ``shortest`` is the length of the shorter word of the pairs that a block finds.
    """
    length = F.char_length("word")
    keys = []
    for shortest in (length - 1, length):
        half = F.floor(shortest / 2).cast("int")
        for side, piece in (("start", F.left("word", half)), ("end", F.right("word", shortest - half))):
            keys.append(F.struct(shortest.alias("shortest"), F.lit(side).alias("side"), piece.alias("piece")))
    return words.select("word", "n", F.explode(F.array(*keys)).alias("block")).select("word", "n", "block.*")


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each index of a task; rows come sorted by index, entries first."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (shortest, side, _, _), members in itertools.groupby(rows, key=lambda row: row[:4]):
        apart = shortest // 2 if side == "end" else None
        entries, index, ready = [], None, []
        out = []
        for *_, indexed, n, word in itertools.chain(members, [(False, None, None)]):
            if indexed:
                entries.append((word, n))
                continue
            if index is None:
                index, ready = PositionIndex([w for w, _ in entries]), [w for w, _ in entries]
            for query in itertools.chain(ready, [word] if word is not None else []):
                lengths = (shortest, shortest + 1) if len(query) == shortest else (shortest,)
                near = index.near(query, lengths, apart)
                if near:  # entries are sorted, so the lowest bit is the most frequent word
                    best = entries[(near & -near).bit_length() - 1]
                    out.append((query, near.bit_count(), *best))
            ready = []
            if len(out) >= 10_000:
                yield _found(out)
                out = []
        if out:
            yield _found(out)


def _found(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in zip(*rows)], ["word", "near", "best", "best_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` of every word of ``words(word, n)`` that has near words.

    ``best`` is a struct of the near word with the largest ``n``, ties to the smallest in
    code-point order. Words must be distinct.
    """
    blocks = _blocks(words)
    key = ["shortest", "side", "piece"]
    sizes = blocks.groupBy(*key).agg(F.count("*").alias("members")).where("members > 1")
    indexes = F.ceil(F.col("members") / INDEX_WORDS).cast("int")
    dealt = (blocks.join(sizes, key)
             .withColumn("own", F.pmod(F.xxhash64("word"), indexes).cast("int"))
             .withColumn("index", F.explode(F.sequence(F.lit(0), indexes - 1)))
             .select(*key, "index", (F.col("own") == F.col("index")).alias("indexed"), "n", "word"))
    found = (dealt.repartition(*key, "index")
             .sortWithinPartitions(*key, "index", F.desc("indexed"), F.desc("n"), "word")
             .mapInArrow(_search, "word string, near long, best string, best_n long"))
    first = F.min(F.struct((-F.col("best_n")).alias("less"), F.col("best").alias("word")))
    return (found.groupBy("word").agg(F.sum("near").alias("n_near"), first.alias("best"))
            .select("word", "n_near", F.struct(F.col("best.word"), (-F.col("best.less")).alias("n")).alias("best")))


def _roots(variants: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``variants(word, form)`` ends.

    Each round doubles how far a word has come. A form is many times more frequent than
    its variant, so there are few rounds.
    """
    ways = saved(variants.select("word", F.col("form").alias("root")))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(ways.join(further, "root", "left")
                       .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word of ``words(word, n)``.

    ``form`` is the word's most frequent near word if that is at least ``times`` as
    frequent, else NULL; ``root`` is where the forms lead in the end, the word itself if
    it has none. Rows without a word are left out, repeated words add up, and an empty
    table gives no row.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variant")
    words = saved(words.where("word <> ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")))
    known = saved(words.join(near_words(words), "word", "left")
                  .withColumn("best", F.when(F.col("best.n") >= F.col("n") * times, F.col("best")))
                  .select("word", F.col("best.word").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                          F.col("best.n").alias("form_n")))
    return (known.join(_roots(known.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
