"""Toxicity scores by weak supervision.

Voters, most of them word lists, mark texts; none is right every time, and
several tend to fire together.  A generative model of their votes estimates how
reliable each is and how much they repeat each other, and so gives every text a
probable label.  A linear classifier over single words learns from those labels
and scores all texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indicalake.llm.text_scan import NO_LETTER, blocks, lists
from indicalake.session import materialize

# Insults by theme, in English, Spanish, French and German.
LEXICONS = {
    "stupidity": "idiot moron stupid imbecile dumb idiota estúpido imbécil idiote stupide crétin dumm trottel blödmann",
    "contempt": "trash scum worthless garbage vermin basura escoria inútil ordure racaille müll abschaum wertlos",
    "disgust": "disgusting pathetic vile filthy repulsive asqueroso patético dégoûtant pathétique ekelhaft erbärmlich",
    "mockery": "clown loser freak coward payaso perdedor cobarde bouffon perdant versager feigling",
}
PRONOUNS = "you your tú usted vosotros toi vous du dich ihr euch".split()
LEARNT_VOTERS = 3
# Votes are kept as bits: the themes, the learnt lists, several insults, an insult with a pronoun, nothing found.
N_VOTERS = len(LEXICONS) + LEARNT_VOTERS + 3


def sampled(docs: DataFrame, n_rows: int, limit: int) -> DataFrame:
    """About ``limit`` rows, the same on every run, or all if there are fewer."""
    share = int((1 << 30) * min(1.0, limit / max(n_rows, 1)))
    return docs.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share)


def telling_words(labelled: DataFrame, most: int = 90, least_ratio: float = 6.0, sure_ratio: float = 3.0) -> list[str]:
    """Words far more frequent among toxic texts than others, strongest first.

    ``labelled`` has ``text`` and ``toxic``.  Copies of a text count once.  A word must be
    ``least_ratio`` times as frequent, and ``sure_ratio`` times at the lower end of the
    95 % confidence interval, which tells rare words from chance.
    """
    texts = labelled.dropDuplicates(["text"])
    totals = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not totals.get(1) or not totals.get(0):
        return []
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
    counts = (words.filter("word != ''").groupBy("word")
              .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")))
    ratio = ((F.col("toxic") + 0.5) / totals[1]) / ((F.col("other") + 0.5) / totals[0])
    error = F.sqrt(1 / (F.col("toxic") + 0.5) - 1 / (totals[1] + 1) + 1 / (F.col("other") + 0.5) - 1 / (totals[0] + 1))
    found = (counts.filter((ratio >= least_ratio) & (F.log(ratio) - 1.96 * error >= math.log(sure_ratio)))
             .orderBy(F.desc(F.log(ratio) * F.sqrt("toxic")), "word").limit(most))
    return [r.word for r in found.collect()]


def find_words(docs: DataFrame, words: list[str]) -> DataFrame:
    """``id, n_words, found``: which of ``words`` each whole text holds, by position in the list."""
    listed = next(blocks(pa.array([" ".join(words)]), separators=NO_LETTER))[2].word_hashes if words else np.zeros(0, np.uint64)
    order = np.argsort(listed)
    ordered = listed[order]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, block in blocks(pc.utf8_lower(batch.column(1)), separators=NO_LETTER):
                hashes = block.word_hashes
                place = np.minimum(np.searchsorted(ordered, hashes), max(len(ordered) - 1, 0))
                hit = np.flatnonzero(ordered[place] == hashes) if len(ordered) else np.zeros(0, np.int64)
                pairs = np.unique(np.stack([block.word_doc[hit], order[place[hit]]]), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(block.word_offsets)),
                     lists(pairs[1].astype(np.int32), pairs[0], end - first)], ["id", "n_words", "found"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(scan, f"id {id_type}, n_words long, found array<int>")


def votes(words: list[str], learnt: list[str]) -> Column:
    """The voters' bits from the ``found`` positions."""
    def any_of(group: list[str]) -> Column:
        return F.arrays_overlap("found", F.array(*[F.lit(words.index(w)) for w in group])) if group else F.lit(False)

    insults = F.filter("found", lambda x: ~x.isin(*[words.index(w) for w in PRONOUNS]))
    fired = [any_of(x.split()) for x in LEXICONS.values()]
    fired += [any_of(learnt[i::LEARNT_VOTERS]) for i in range(LEARNT_VOTERS)]
    fired += [F.size(insults) >= 2, (F.size(insults) >= 1) & any_of(PRONOUNS), F.size(insults) == 0]
    bits = F.lit(0)
    for i, f in enumerate(fired):
        bits = bits + f.cast("int") * (1 << i)
    return bits


def label_model(patterns: np.ndarray, counts: np.ndarray, labelled: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of the toxic class for each vote pattern.

    ``patterns`` is a 0/1 matrix, ``counts`` the texts with each pattern and ``labelled``
    the texts labelled 0 and 1 among them.  Expectation maximisation fits each
    voter's rates in both classes.  Voters that agree more than the classes
    explain share one weight.
    """
    known = labelled.sum(axis=1)
    seen = (labelled[:, 1] + 0.5) / (known + 1)
    toxic = np.where(known > 0, seen, patterns[:, :-1].max(axis=1, initial=0) * 0.8 + 0.1)
    weights = np.ones(patterns.shape[1])
    for _ in range(rounds):
        mass = np.stack([(1 - toxic) * counts, toxic * counts]) + 1e-9
        rates = (mass @ patterns + 0.5) / (mass.sum(axis=1, keepdims=True) + 1)
        share = mass.sum(axis=1) / mass.sum()
        # correlation of the votes within the classes
        rest = [patterns - r for r in rates]
        covariance = sum((x * m[:, None]).T @ x for x, m in zip(rest, mass)) / mass.sum()
        spread = np.sqrt(np.diag(covariance)) + 1e-9
        weights = 1 / np.clip(covariance / np.outer(spread, spread) - 1e-9, 0, None).sum(axis=1).clip(1)
        evidence = patterns * np.log(rates[1] / rates[0]) + (1 - patterns) * np.log((1 - rates[1]) / (1 - rates[0]))
        odds = np.log(share[1] / share[0]) + evidence @ weights
        unseen = counts - known
        toxic = (labelled[:, 1] + unseen / (1 + np.exp(-odds.clip(-30, 30)))) / np.maximum(counts, 1e-9)
    return toxic


def fit_linear(found: list[list[int]], targets: np.ndarray, n_words: int, penalty: float = 0.3) -> np.ndarray:
    """Logistic regression on word presence by Newton steps; the intercept comes last."""
    x = np.zeros((len(found), n_words + 1))
    x[:, -1] = 1
    for row, hits in zip(x, found):
        row[hits] = 1
    ridge = np.append(np.full(n_words, penalty), 1e-3)
    w = np.zeros(n_words + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
        gradient = x.T @ (p - targets) + ridge * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_labelled: int = 20_000, max_training: int = 20_000) -> DataFrame:
    """``id_col, score`` for every row of ``docs``, from its text alone.

    ``labels`` (``id_col, label_col``) are the labels to learn from; null ones are
    ignored, and without any the word lists alone decide.  New words are learnt
    from at most about ``max_labelled`` labelled texts and the classifier from about
    ``max_training`` texts; the voters' statistics cover all texts.  Null texts
    count as empty and get the score of a text without any listed word.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic")))
    learnt = telling_words(texts.join(sampled(known, known.count(), max_labelled), "id"))
    words = list(dict.fromkeys([w for x in LEXICONS.values() for w in x.split()] + PRONOUNS + learnt))

    found = materialize(find_words(texts, words).withColumn("votes", votes(words, learnt)))
    table = (found.join(known, "id", "left").groupBy("votes")
             .agg(F.count("*").alias("n"), F.sum((F.col("toxic") == 0).cast("int")).alias("clean"),
                  F.sum("toxic").alias("toxic")).fillna(0).toPandas())  # at most 2**N_VOTERS rows
    bits = (table["votes"].to_numpy(np.int64)[:, None] >> np.arange(N_VOTERS)) & 1
    if len(table):
        posterior = label_model(bits.astype(float), table["n"].to_numpy(float), table[["clean", "toxic"]].to_numpy(float))
        target = dict(zip(table["votes"], posterior))
        training = sampled(found, int(table["n"].sum()), max_training).select("votes", "found").toPandas()
        weights = fit_linear([list(x) for x in training["found"]], training["votes"].map(target).to_numpy(float), len(words))
    else:
        weights = np.zeros(len(words) + 1)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    total = F.aggregate("found", F.lit(float(weights[-1])), lambda acc, i: acc + listed[i])
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))
