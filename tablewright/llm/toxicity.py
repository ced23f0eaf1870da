"""Toxicity of documents by a weighted lexicon learnt from labelled ones.

Texts are lower-cased, look-alike letters of other scripts and digits that
stand for letters are folded. Terms are beginnings of words that labelled toxic
documents hold far more often than others, in whatever language. One Aho-Corasick
automaton finds all terms in one pass; those inside an exception phrase don't
count. Each term weighs as much as the labelled documents say; the sum, in itself
and in relation to the document's length, gives the probability of the label.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import col
from tablewright.plans.tables import load, saved

#: Phrases in which a term is no insult.
EXCEPTIONS = (
    "idiot proof, idiot-proof, class clown, clown fish, guinea pig, pig iron, trash can, trash bin, garbage collection, "
    "garbage collector, garbage truck, fool proof, april fools, useless use of, dumb terminal, dumb waiter, dumb bell, "
    "cabrón de monte, camión de basura"
).split(", ")
#: Cyrillic and Greek letters that look like Latin ones, then digits and signs that stand for letters.
LOOK_ALIKES = dict(zip("асеорхуіјѕԁһԛԝкмтвнαεικνορτυχ", "aceopxyijsdhqwkmtbhaeiknoptux", strict=True))
SUBSTITUTES = dict(zip("0134578@", "oieastba", strict=True))

#: At most about this many labelled documents are used to set the weights, and to choose terms.
FITTED_DOCUMENTS = 50_000
TERM_DOCUMENTS = 10_000
#: Letters of a term, the toxic documents that must hold it, and how much likelier they hold it than others.
TERM_LETTERS = range(4, 11)
TOXIC_HOLDERS = 4
LEAST_ODDS = 2.5
MOST_TERMS = 5_000
_WORD = re.compile(r"[^\W_]+")
FOLD = str.maketrans(LOOK_ALIKES | SUBSTITUTES)


def fold(text: str) -> str:
    """Lower case with look-alikes and substitutes as plain letters; positions stay."""
    lowered = text.lower()
    return lowered.translate(FOLD)


def term_finder(terms: list[str], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    finder = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        finder.add_word(fold(term), (number, len(term)))
    for phrase in exceptions:
        finder.add_word(fold(phrase), (-1, len(phrase)))
    finder.make_automaton()
    return finder


def find_terms(finder: ahocorasick.Automaton, text: str) -> list[int]:
    """The number of each term that begins a word of `text`, outside exception phrases."""
    if not len(finder):
        return []
    folded = fold(text)
    found, excepted = [], []
    for last, (number, length) in finder.iter(folded):
        first = last - length + 1
        if folded[first - 1 : first].isalnum() or number < 0 and folded[last + 1 : last + 2].isalnum():
            continue
        (found if number >= 0 else excepted).append((first, last, number))
    if not excepted:
        return [n for *_, n in found]
    excepted.sort()
    starts = [first for first, *_ in excepted]
    # How far the exceptions reach that have begun by then; a term that ends within it is in one of them.
    reach = [-1, *accumulate((last for _, last, _ in excepted), max)]
    return [n for first, last, n in found if last > reach[bisect_right(starts, first)]]


def _scan(terms: list[str], exceptions: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = term_finder(terms, exceptions)
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([find_terms(finder, t) for t in texts], pa.list_(pa.int32())),
                    pa.array([t.count(" ") + t.count("\n") + 1 for t in texts], pa.int64()),
                ],
                ["id", "terms", "words"],
            )

    return run


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct beginnings of each text's words, with the text's label."""
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(_WORD.findall(fold(text)))
            found = {w[:n] for w in words for n in TERM_LETTERS if n <= len(w)}
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array([label] * len(found), pa.int32())], ["term", "label"])


def learn_terms(texts: DataFrame, known: DataFrame) -> list[str]:
    """Beginnings of words that mark toxic documents, likeliest first.

    `texts` has `id` and `text`, `known` has `label_id` and `label`, at most about
    TERM_DOCUMENTS rows. Copies of a text count once. A beginning is left out if
    a shorter one marks toxic documents at least as well.
    """
    same = F.col("id") == F.col("label_id")
    sample = texts.join(F.broadcast(known), same).where("text <> ''").groupBy("text").agg(F.max("label").alias("label"))
    sample = saved(sample, "toxic-sample")
    toxic, documents = sample.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    held = sample.mapInArrow(_beginnings, "term string, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all")
    )
    share = (F.col("toxic") + 0.5) / (toxic + 1)
    odds = F.log(share) - F.log((F.col("all") - F.col("toxic") + 0.5) / (documents - toxic + 1))
    found = held.where(F.col("toxic") >= TOXIC_HOLDERS).withColumn("odds", odds).where(F.col("odds") >= LEAST_ODDS)
    best = found.orderBy(F.desc("odds"), F.length("term"), "term").limit(MOST_TERMS).collect()
    odds_of = {r["term"]: r["odds"] for r in best}
    return [t for t, value in odds_of.items() if not any(odds_of.get(t[:n], -1) >= value for n in range(1, len(t)))]


def _logistic_fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a small ridge penalty, by Newton steps."""
    x = np.column_stack((np.ones(len(features)), features))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - 1e-2 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    terms: list[str] | None = None,
    exceptions: tuple[str, ...] = tuple(EXCEPTIONS),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> DataFrame:
    """Score every document between 0 and 1; higher means toxic is likelier.

    `labels` has the id column and `label_col` (0 or 1) for the documents to
    learn from; of repeated ids the highest label counts, and at most about
    FITTED_DOCUMENTS are used, picked by a hash of the id. `terms`, beginnings of
    words, are learnt from them as well unless given. Missing and empty
    texts have no terms and get the score of such documents. Without labels of
    both kinds each term weighs 1. Returns the id column, `score` and `n_terms`,
    one row per row of `docs`; other columns play no part.
    """
    kind = docs.select(id_col).schema[0].dataType.simpleString()
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    known = labels.where(col(label_col).isNotNull()).groupBy(col(id_col).alias("label_id")).agg(
        F.max(col(label_col)).cast("int").alias("label")
    )
    known = saved(known, "toxic-labels")
    labelled = max(1, known.count())
    draw = F.pmod(F.xxhash64("label_id"), F.lit(1_000_000)) / 1_000_000
    if terms is None:
        terms = learn_terms(texts, known.where(draw < TERM_DOCUMENTS / labelled))
    known = known.where(draw < FITTED_DOCUMENTS / labelled)
    scanned = saved(texts.mapInArrow(_scan(list(terms), tuple(exceptions)), f"id {kind}, terms array<int>, words long"), "toxic-terms")
    learnt = saved(scanned.join(known, F.col("id") == F.col("label_id")).select("terms", "words", "label"), "toxic-learnt")
    totals = learnt.agg(F.count("*"), F.sum("label")).first()
    positive, negative = totals[1] or 0, totals[0] - (totals[1] or 0)
    weights = np.ones(len(terms))
    if positive and negative:
        per_term = learnt.select("label", F.explode(F.array_distinct("terms")).alias("t")).groupBy("t").agg(
            F.sum("label"), F.count("*")
        )
        for term, toxic, both in per_term.collect():
            odds = np.log((toxic + 0.5) / (positive + 1)) - np.log((both - toxic + 0.5) / (negative + 1))
            weights[term] = np.clip(odds, 0, 5) / 2.5

    weight = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("terms", F.lit(0.0), lambda s, t: s + F.element_at(weight, t + 1))
    features = [F.least(total, F.lit(8.0)), F.least(total, F.lit(2.0)), total / F.sqrt(F.col("words") + 25.0)]
    factors = np.array([-3.0, 0.5, 1.0, 1.0])
    if positive and negative:
        fitted = learnt.select(*[f.alias(f"f{i}") for i, f in enumerate(features)], "label").toPandas().to_numpy(float)
        factors = _logistic_fit(fitted[:, :-1], fitted[:, -1])
    return scanned.select(
        F.col("id").alias(id_col), _probability(features, factors).alias("score"), F.size("terms").cast("long").alias("n_terms")
    )


def _probability(features: list[Column], factors: np.ndarray) -> Column:
    z = F.lit(float(factors[0]))
    for feature, factor in zip(features, factors[1:], strict=True):
        z = z + feature * float(factor)
    return 1 / (1 + F.exp(-z))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all `documents`, learnt from two thirds of their `labels`."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    scored = score_toxicity(load(spark, tables_dir, "documents"), load(spark, tables_dir, "labels").where(~held_out))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_terms"
    )
