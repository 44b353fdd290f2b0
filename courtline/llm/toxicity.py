"""Toxicity from a weighted lexicon that sees through disguised spellings.

Texts are folded first: lower case, look-alike letters of other scripts and
digits written for letters become plain letters, punctuation becomes a blank.
One Aho-Corasick automaton then finds all lexicon entries in a single pass over
a text.  An entry is a whole word or the stem that words begin with.  Exception
phrases, harmless pairs of words around an entry, take its weight back.  The sum
of weights per word of the text is turned into a probability.

Entries, weights, exceptions and the final curve are learned from labelled
documents; the scoring itself is a scan without a shuffle.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import scramble, text_chunks
from courtline.session import materialize

SAMPLE_PER_CLASS = 4000
MAX_ENTRIES = 20000
STEM_LENGTHS = (4, 5, 6, 7)
#: Smallest five-word shingles that two texts are compared by before they count as two witnesses.
SIGNATURES = 4
#: Likelihood ratio that a term must reach to enter the lexicon: about one chance in 100,000.
EVIDENCE = 20.0
#: Letters that look alike: what stands first in each pair is read as what follows.
LOOKALIKES = ("аa вb сc ԁd еe ѕs һh іi јj кk ӏi мm пn оo рp ԛq гr тt υu ѵv ԝw хx уy "
              "αa βb εe ηn ιi κk νv οo ρp τt χx γy ıi łl øo "
              "0o 1i 3e 4a 5s 7t 8b 9g @a $s li")
_FOLD = {ord(pair[0]): pair[1] for pair in LOOKALIKES.split()}
_FOLD |= {c: " " for c in range(128) if not chr(c).isalnum() and c not in _FOLD}


def fold(text: str | None) -> str:
    """Folded words with one blank around each: ``"You 1D10T!"`` becomes ``" you idiot "``."""
    text = (text or "").lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {' '.join(text.translate(_FOLD).split())} "


@dataclass(frozen=True)
class ToxicityModel:
    """Entries are folded words, with a blank at their end unless they are stems."""

    weights: dict[str, float]
    exceptions: dict[str, float]
    slope: float = 2.0
    offset: float = -2.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in [*self.weights.items(), *((f"{x} ", -w) for x, w in self.exceptions.items())]:
            found.add_word(f" {entry}", (len(entry), weight))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def probability(self, strength: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * strength + self.offset, -30, 30)))


def strengths(texts: Iterable[str | None], automaton: ahocorasick.Automaton | None) -> Iterator[float]:
    """Lexicon weight per word of each text, on a logarithmic scale."""
    for text in texts:
        folded = fold(text)
        total = sum(weight for _, (_, weight) in automaton.iter(folded)) if automaton else 0.0
        yield math.log1p(100 * max(0.0, total) / (folded.count(" ") + 10))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(fold(text).split())
            counts[label].update({w[:n] for w in words for n in STEM_LENGTHS if len(w) > n} | {f"{w} " for w in words if len(w) > 2})
    terms = list(counts[1])  # terms without toxic documents carry no weight; their partners elsewhere count below
    rest = [t for t in counts[0] if t not in counts[1]]
    yield pa.RecordBatch.from_arrays([pa.array(terms + rest, pa.string()), pa.array([counts[1][t] for t in terms] + [0] * len(rest), pa.int64()),
                                      pa.array([counts[0][t] for t in terms + rest], pa.int64())], ["term", "toxic", "clean"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        shingles, bounds = chunk.shingles(5)
        full = np.flatnonzero(np.diff(bounds))
        columns = []
        for seed in range(1, SIGNATURES + 1):
            least = -np.arange(1, len(bounds), dtype=np.int64)
            if len(full):
                least[full] = np.minimum.reduceat(scramble(shingles + np.uint64(seed)), bounds[:-1][full]).view(np.int64)
            columns.append(pa.array(least))
        yield pa.RecordBatch.from_arrays([*chunk.batch.columns, *columns], [*chunk.batch.schema.names, *(f"_least{i}" for i in range(SIGNATURES))])


def _one_of_copies(sample: DataFrame) -> DataFrame:
    """Leave one document of each group of copies, so that a text copied often proves no more than one."""
    schema = sample.withColumns({f"_least{i}": F.lit(0).cast("long") for i in range(SIGNATURES)}).schema
    left = sample.mapInArrow(_signatures, schema)
    for i in range(SIGNATURES):
        left = left.groupBy("label", f"_least{i}").agg(F.min_by(F.struct(*left.columns), F.struct("_key", "text")).alias("row")).select("row.*")
    return left


def _evidence(toxic, clean, all_toxic: int, all_clean: int):
    """Likelihood ratio of a term that favours toxic documents; 0 if it does not."""
    share = (toxic + clean) / F.lit(float(all_toxic + all_clean))
    part = lambda n, total: F.when(n > 0, n * F.log(n / (share * total))).otherwise(0.0)
    return F.when(toxic * all_clean > clean * all_toxic, 2 * (part(toxic, all_toxic) + part(clean, all_clean))).otherwise(0.0)


def _lexicon(rows: list, all_toxic: int, all_clean: int) -> dict[str, float]:
    """Log odds of the terms, one for each family of terms that begin alike.

    A stem stands for longer terms with about its odds; where a longer term has
    much higher odds, the stem owes its own to that term and goes.
    """
    odds = {r["term"]: math.log((r["toxic"] + 0.5) / (all_toxic + 1)) - math.log((r["clean"] + 0.5) / (all_clean + 1)) for r in rows}
    odds = {t: w for t, w in odds.items() if w > 2}
    for term, weight in sorted(odds.items(), key=lambda x: (-len(x[0]), x[0])):
        for stem in (term[:n] for n in STEM_LENGTHS if n < len(term)):
            if odds.get(stem, weight) < weight - 1:
                odds.pop(stem)
    return {t: round(w, 6) for t, w in odds.items() if not any(t[:n] in odds for n in STEM_LENGTHS if n < len(t))}


def _phrases(weights: dict[str, float]):
    stems = {n for n in STEM_LENGTHS if any(len(t) == n and t[-1] != " " for t in weights)}

    def weight(word: str) -> float:
        return max([weights.get(f"{word} ", 0.0), *(weights.get(word[:n], 0.0) for n in stems)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list] = {}
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = fold(text).split()
                hits = {k: w for k, word in enumerate(words) if (w := weight(word))}
                for phrase, w in {(" ".join(words[i:i + 2]), w) for k, w in hits.items() for i in (k - 1, k) if 0 <= i < len(words) - 1}:
                    found.setdefault(phrase, [w, 0, 0])[1 + label] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), *(pa.array([v[i] for v in found.values()], t) for i, t in enumerate((pa.float64(), pa.int64(), pa.int64())))], ["phrase", "weight", "clean", "toxic"])

    return count


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", key: str = "doc_id",
                 per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Learn lexicon, exceptions and curve from at most ``per_class`` documents of each class.

    The sample takes the keys with the smallest hashes; null labels are left
    out.  Without documents of both classes the lexicon is empty and every text
    scores low.  At most ``MAX_ENTRIES`` terms reach the driver, the strongest.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label"))
    parts = [known.where(F.col("label") == c).orderBy(F.xxhash64("_key"), "_key").limit(per_class) for c in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))  # at most 2 * per_class rows
    sample = documents.select(F.col(key).alias("_key"), "text").join(chosen, "_key").select("_key", "label", "text")
    sample = materialize(_one_of_copies(sample).select("label", "text"))
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel({}, {}, offset=-5.0)
    terms = sample.mapInArrow(_terms, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    strong = terms.withColumn("evidence", _evidence(F.col("toxic"), F.col("clean"), totals[1], totals[0])).where(F.col("evidence") >= EVIDENCE)
    weights = _lexicon(strong.orderBy(F.desc("evidence"), "term").limit(MAX_ENTRIES).collect(), totals[1], totals[0])
    phrases = sample.mapInArrow(_phrases(weights), "phrase string, weight double, clean long, toxic long").groupBy("phrase").agg(F.max("weight").alias("weight"), F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    harmless = phrases.where((F.col("clean") >= 3) & (F.col("clean") * totals[1] > 10 * F.col("toxic") * totals[0]))
    exceptions = {r["phrase"]: r["weight"] for r in harmless.orderBy(F.desc("clean"), "phrase").limit(MAX_ENTRIES).collect()}
    model = ToxicityModel(weights, exceptions)
    rows = score_toxicity(sample, model, "_score", "_strength").select("label", "_strength").toPandas()
    return ToxicityModel(weights, exceptions, *_curve(rows["_strength"].to_numpy(), rows["label"].to_numpy()))


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, both classes counting the same, slightly damped."""
    each = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    inputs, at = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(inputs @ at, -30, 30)))
        slope = inputs.T @ (each * (p - y)) + 1e-4 * at
        at = at - np.linalg.solve((inputs * (each * p * (1 - p))[:, None]).T @ inputs + 1e-4 * np.eye(2), slope)
    return float(at[0]), float(at[1])


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score", strength: str | None = None) -> DataFrame:
    """Add the probability of toxicity to every document; null and empty texts get the lowest.

    All columns stay; columns already called ``name`` or ``strength`` are replaced.
    """
    added = [name, *([strength] if strength else [])]
    kept = documents.drop(*added)
    schema = kept.withColumns({c: F.lit(0.0) for c in added}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = model.automaton()
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            x = np.fromiter(strengths((t.as_py() for t in text), automaton), float, len(text))
            columns = [pa.array(model.probability(x), pa.float64()), pa.array(x, pa.float64())][:len(added)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return kept.mapInArrow(score, schema)
