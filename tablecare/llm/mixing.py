"""Mixing documents to target weights when each belongs to several domains a little.

A classifier, trained on a labelled table, gives every document a probability for
each domain. Weighting documents by nonnegative rates gives each domain an expected
number of tokens. Projected gradient descent fits the rates so that these totals
meet the targets in the least-squares sense, starting from one:
each step sums one number per domain over all documents and moves every rate along
its own probabilities, not below zero.

Labels err now and then, so a classifier gives every text a few percent of each
domain. Held-out labels tell where evidence for a domain begins; below that point
its probability is zero, and a rare domain can be told from the errors.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecare.llm.arrow_text import text_function, utf8
from tablecare.llm.simhash import simhash
from tablecare.llm.storage import saved
from tablecare.llm.tokens import token_count

#: At most so many labelled documents train the classifier, a fixed pseudo-random choice.
TRAINING_DOCS = 6000
BUCKETS = 1 << 15
STEPS = 200
SHRINKAGE = 1e-5
#: A telling word's least chi-squared value: chance exceeds it for one bucket in a million.
MIN_CHI_SQUARED = 24.0
#: Texts whose fingerprints differ in so many bits at most are copies of one text.
COPY_BITS = 3
#: Log-likelihood that a cut through the held-out labels must gain to count as evidence.
MIN_GAIN = 10.0
#: Rates that differ less from one give one copy; no text is dropped or repeated for so little.
NEAR_ONE = 0.02
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_UPPER, _SYMBOLS = bytes(range(65, 91)), b"#*$%&|<>!"


def features(text: bytes) -> np.ndarray:
    """Bucket numbers of a text's distinct words and of its coarse shape.

    The first buckets tell how much of it is upper case, symbols and repetition.
    """
    words = text.translate(_PLAIN).split()
    distinct = set(words)
    size = max(1, len(text))
    shape = [int(8 * (len(text) - len(text.translate(None, _UPPER))) / size),
             16 + min(15, int(64 * (len(text) - len(text.translate(None, _SYMBOLS))) / size)),
             32 + int(15 * len(distinct) / max(1, len(words)))]
    hashed = np.fromiter(map(zlib.crc32, distinct), np.int64, len(distinct))
    return np.unique(np.append(64 + hashed % (BUCKETS - 64), shape))


@dataclass
class DomainClassifier:
    """Multinomial logistic regression over features of a text."""

    domains: list[str]
    weights: np.ndarray  # one row per bucket, the last for the constant
    cuts: np.ndarray  # where evidence for each domain begins
    errors: np.ndarray  # how often labels name each domain without evidence
    main: int  # the most common domain, which has all documents without evidence

    def posteriors(self, texts: list[bytes]) -> np.ndarray:
        scores = np.array([self.weights[features(t)].sum(axis=0) for t in texts]).reshape(len(texts), -1)
        raw = _softmax(scores + self.weights[-1])
        out = np.where(raw > self.cuts, (raw - self.errors) / np.maximum(1 - self.errors, 1e-9), 0).clip(0, 1)
        out[:, self.main] = 0
        out[:, self.main] = (1 - out.sum(axis=1)).clip(0, 1)
        return out


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_classifier(labelled: DataFrame, text: str = "text", domain: str = "domain") -> DomainClassifier:
    """Train on rows with a text and a domain; at most ``TRAINING_DOCS`` of them.

    Only feature numbers come to the driver. Without labelled rows there is one
    domain, ``all``.
    """
    @text_function("array<int>")
    def numbers(column: pa.Array) -> pa.Array:
        return pa.array([features(t).tolist() for t in utf8(column)], pa.list_(pa.int32()))

    rows = _without_copies(labelled.select(F.col(domain), numbers(F.col(text)), simhash(F.col(text))).collect())
    if not rows:
        return DomainClassifier(["all"], np.zeros((BUCKETS + 1, 1)), np.ones(1), np.zeros(1), 0)
    domains = sorted({r[0] for r in rows})
    truth = np.array([[r[0] == d for d in domains] for r in rows], float)
    found = [np.array(r[1]) for r in rows]
    # Each half is judged by what the other half teaches.
    held_out = np.zeros_like(truth)
    for half in (0, 1):
        weights = _fit_weights(found[1 - half::2], truth[1 - half::2])
        if weights is not None:
            held_out[half::2] = _softmax(np.array([weights[f].sum(axis=0) for f in found[half::2]]).reshape(
                -1, len(domains)) + weights[-1])
    cuts, errors = np.transpose([evidence(held_out[:, k], truth[:, k]) for k in range(len(domains))])
    return DomainClassifier(domains, _fit_weights(found, truth), cuts, errors, int(truth.sum(axis=0).argmax()))


def _without_copies(rows: list) -> list:
    """The rows in a fixed order, without near copies of earlier ones.

    Words that only the copies of one text share would seem to tell its domain.
    """
    rows = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    prints = np.array([r[2] for r in rows], np.int64).view(np.uint64)
    return [r for i, r in enumerate(rows) if not (np.bitwise_count(prints[:i] ^ prints[i]) <= COPY_BITS).any()]


def evidence(scores: np.ndarray, named: np.ndarray) -> tuple[float, float]:
    """The score that best parts texts that labels name from others, and the share named below it.

    If no score parts them beyond chance, there is no evidence: the cut is 1.
    """
    order = np.argsort(scores, kind="stable")
    scores, named = scores[order], named[order]
    n, below = np.arange(1, len(named)), np.cumsum(named)[:-1]
    above, rest = named.sum() - below, len(named) - n

    def likelihood(hits, size):
        share = np.clip(hits / size, 1e-9, 1 - 1e-9)
        return hits * np.log(share) + (size - hits) * np.log(1 - share)

    gain = likelihood(below, n) + likelihood(above, rest) - likelihood(named.sum(), len(named))
    gain[(scores[1:] <= scores[:-1]) | (above / rest <= below / n)] = 0
    if not len(gain) or gain.max() < MIN_GAIN:
        return 1.0, 0.0
    at = int(gain.argmax())
    return (scores[at] + scores[at + 1]) / 2, below[at] / n[at]


def _fit_weights(found: list[np.ndarray], truth: np.ndarray) -> np.ndarray | None:
    """A weight per bucket and domain from the buckets of each text; None without texts."""
    if not found:
        return None
    flat, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(f) for f in found])
    domains = range(truth.shape[1])
    # Only words that tell a domain apart beyond chance may carry weight; most words of
    # a small table occur in one domain by accident. The likelihood form of chi-squared
    # holds for rare words too.
    holds = np.stack([np.bincount(flat, truth[owner, k], BUCKETS) for k in domains], axis=1)
    share, rows_with = truth.mean(axis=0), np.maximum(holds.sum(axis=1, keepdims=True), 1)

    def part(seen, expected):
        return seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))

    chi_squared = 2 * (part(holds, rows_with * share) + part(rows_with - holds, rows_with * (1 - share)))
    telling = (chi_squared > MIN_CHI_SQUARED).any(axis=1) & (holds.sum(axis=1) > 0)
    column, use = np.cumsum(telling) - 1, telling[flat]
    x = np.zeros((len(found), telling.sum() + 1))
    x[:, -1] = 1
    x[owner[use], column[flat[use]]] = 1
    fitted, square = np.zeros((x.shape[1], len(domains))), np.full((x.shape[1], len(domains)), 1e-6)
    for _ in range(STEPS):  # gradient steps scaled per weight, so that rare telling words count
        step = x.T @ (_softmax(x @ fitted) - truth) / len(found) + SHRINKAGE * fitted
        square += step ** 2
        fitted -= 0.5 * step / np.sqrt(square)
    weights = np.zeros((BUCKETS + 1, len(domains)))
    weights[:-1][telling], weights[-1] = fitted[:-1], fitted[-1]
    return weights


def training_rows(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``(text, domain)`` of a bounded choice of labelled documents.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. Domains are ``toxic``, else
    ``good`` or ``poor`` by quality. Labels without an id or a value are left out.
    """
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").otherwise("poor")
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL AND quality IS NOT NULL")
              .select(F.col("doc_id").alias("_id"), domain.alias("domain"))
              .orderBy(F.xxhash64("_id"), "_id", "domain").limit(TRAINING_DOCS))
    return (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(chosen), "_id")
            .select("text", "domain"))


def domain_posteriors(classifier: DomainClassifier, text: Column) -> Column:
    """The probability of each of the classifier's domains, as an array."""
    @text_function("array<double>")
    def posteriors(column: pa.Array) -> pa.Array:
        return pa.array(classifier.posteriors(list(utf8(column))).tolist(), pa.list_(pa.float64()))

    return posteriors(text)


def text_size(text: Column, tokenizer_path: str | None) -> Column:
    """Tokens of a text, or its bytes without a tokenizer: words are no measure in scripts without spaces."""
    return token_count(text, tokenizer_path) if tokenizer_path else F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def fit_rates(weighted: DataFrame, targets: list[float], steps: int = 40,
              tolerance: float = 2e-3) -> list[list[float]]:
    """The moves along the posteriors that take each document's rate from one to its fitted value.

    ``weighted`` has ``posterior`` and ``tokens``. Projected gradient steps minimize the
    squared distance of the domains' tokens from their targets, each domain's counted
    by how much its own documents can change it, so that a small domain is met as well as a large one.
    They start from one; unless a rate reaches zero on the way, the result is the least change
    that meets the targets. The domain with the largest target keeps its tokens and sets
    the scale. A step needs one aggregate: each
    domain's tokens under the current rates and, for the length of the step, how
    domains overlap in documents that are still used. The fit ends when the total of every
    domain with a weight is within ``tolerance`` of its target, or when steps no longer help.
    """
    k = len(targets)
    share = np.array(targets, float) / max(sum(targets), 1e-12)
    moves, budget = [], None
    posterior = [F.col("posterior")[i] for i in range(k)]
    for _ in range(steps):
        rate = rate_column(moves)
        used = F.when(rate > 0, F.col("tokens")).otherwise(0)
        sums = [F.sum(F.col("tokens") * rate * p) for p in posterior]
        overlaps = [F.sum(used * p * q) for p in posterior for q in posterior]
        row = weighted.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums + overlaps)]).first()
        values = np.array([float(x or 0) for x in row])
        totals, overlap = values[:k], values[k:].reshape(k, k)
        if budget is None:
            lead = int(share.argmax())
            budget = totals[lead] / share[lead] if share[lead] else 0.0
        excess = totals - budget * share
        if budget <= 0 or (np.abs(excess) <= tolerance * budget * share)[share > 0].all():
            break
        # Domains of weight 0 count by their part of all tokens: doubtful documents stay.
        scale = np.where((share > 0) & (overlap.diagonal() > 0), overlap.diagonal(), budget)
        gradient = excess / scale
        change = overlap @ gradient
        length = gradient @ change / max(change @ (change / scale), 1e-300)
        moves.append((-length * gradient).tolist())
        if np.abs(moves[-1]).max() <= 1e-4:
            break
    return moves


def rate_column(moves: list[list[float]]) -> Column:
    """One, moved along the document's posterior step by step, never below zero."""
    rate = F.lit(1.0)
    for move in moves:
        along = sum((F.col("posterior")[i] * F.lit(float(x)) for i, x in enumerate(move)), rate)
        rate = F.greatest(F.lit(0.0), along)
    return rate


def _fitted_rate(weighted: DataFrame, wanted: list[float]) -> Column:
    """The rate of each document, from its posterior.

    Documents that most likely belong to a domain of weight 0 are not used, however
    rare they are; the fit balances the others.
    """
    if not any(wanted):
        return F.lit(1.0)
    at = F.array_position("posterior", F.array_max("posterior")).cast("int")
    usable = F.element_at(F.array(*[F.lit(w > 0) for w in wanted]), at)
    return F.when(usable, rate_column(fit_rates(weighted.where(usable), wanted))).otherwise(0.0)


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                 doc_id: str = "doc_id", text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` with ``domain`` (the likeliest), ``posterior``, ``tokens`` and ``rate``.

    Tokens are those of the tokenizer, or bytes without one. ``posterior`` maps each domain to its probability.
    Domains missing from ``targets`` get weight 0. NULL and empty texts have no tokens
    and follow their posterior. Repeated rows are weighted one by one.
    """
    classifier = fit_classifier(training_rows(docs, labels, doc_id, text))
    names = F.array(*[F.lit(d) for d in classifier.domains])
    weighted = saved(docs.select(F.col(doc_id).alias("doc_id"),
                                 domain_posteriors(classifier, F.col(text)).alias("posterior"),
                                 text_size(F.col(text), tokenizer_path).alias("tokens")))
    rate = _fitted_rate(weighted, [targets.get(d, 0.0) for d in classifier.domains])
    likeliest = F.element_at(names, F.array_position("posterior", F.array_max("posterior")).cast("int"))
    return weighted.select("doc_id", likeliest.alias("domain"), "tokens", rate.alias("rate"),
                           F.map_from_arrays(names, F.col("posterior")).alias("posterior"))


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                  doc_id: str = "doc_id", text: str = "text", tokenizer_path: str | None = None) -> DataFrame:
    """``docs`` repeated as often as their rates say. All columns stay as they are.

    A rate between two whole numbers becomes one of them by a hash of id and text, so
    that the expected number of copies equals the rate and domains keep their totals.
    """
    classifier = fit_classifier(training_rows(docs, labels, doc_id, text))
    posteriors = domain_posteriors(classifier, F.col(text))
    rate = _fitted_rate(saved(docs.select(posteriors.alias("posterior"),
                                          text_size(F.col(text), tokenizer_path).alias("tokens"))),
                        [targets.get(d, 0.0) for d in classifier.domains])
    chance = F.pmod(F.xxhash64(F.lit("copies"), F.col("doc")[doc_id], F.col("doc")[text]), F.lit(1 << 20)) / (1 << 20)
    copies = F.when(F.abs(rate - 1) < NEAR_ONE, 1).otherwise(F.floor(rate + chance).cast("int"))
    return (docs.select(F.struct("*").alias("doc"), posteriors.alias("posterior"))
            .select("doc", F.explode(F.array_repeat(F.lit(True), copies)).alias("copy")).select("doc.*"))
