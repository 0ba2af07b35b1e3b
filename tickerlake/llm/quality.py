"""Judge document quality without labels, from simple rules that vote.

Several rules look at a document and vote that it is good or poor, or abstain.
How far each rule can be trusted is not known in advance:
expectation-maximisation over the votes of all documents estimates it together
with the share of good documents. The resulting probabilities are the labels on
which a linear scorer over hashed text features is trained, which then scores
every document, also where most rules abstain.

Insults are a matter of their own, as an insulting text can be well written.
They are whole words: a short list, and words that labelled texts show to occur
almost only in toxic ones, which covers languages that the list does not. Each
weighs as much as the share of its labelled texts that are toxic, and a text's
toxicity is their weight per word, so one harsh word does not condemn a long text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import record_batch, text_blocks, utf8_texts
from tickerlake.llm.hashing import word_hashes

# Hashed features of a text, and the documents that the scorer is trained on.
SLOTS = 1 << 12
TRAINING_ROWS = 4000
EM_ROUNDS = 100
# Rules look for clear faults, so few good documents should get a vote against. This share is
# believed as if seen in so many documents for each one at hand; clear evidence overrules it.
FALSE_ALARMS, BELIEF = 0.005, 3
POOR, GOOD, ABSTAINS = 0, 1, 2

# Labelled documents in which further insults are looked for, the share of a word's
# documents that must be toxic, and how surprising that must be (log-likelihood ratio).
LABELLED_ROWS, TOXIC_SHARE, MIN_SURPRISE = 20_000, 0.7, 25.0
# Toxicity from which a text counts as toxic: about one sure insult in 200 words.
TOXIC_FROM = 0.005
# Insults known without labels, matched like all as whole words in any case.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")

# What is measured of each text: (poor if over, good if under), or the reverse where poor is lower.
RULES = {
    "symbols": (0.04, 0.02),  # share of bytes that are symbols other than common punctuation
    "capitals": (0.4, 0.15),  # share of ASCII letters that are upper case
    "repeats": (0.1, 0.02),  # share of words that equal the word before
    "long_words": (0.3, 0.1),  # share of words over 12 characters
    "varied": (0.15, 0.3),  # distinct words per word, within stretches of 500 words
    "words": (5, 20),  # number of words
}
LOW_IS_POOR = ("varied", "words")
# Longer texts use fewer new words, so distinct words are counted afresh in each stretch of this many.
STRETCH = 500

# Byte classes: other, blank, digit, lower, upper, common punctuation, symbol, beyond ASCII.
_CLASS = np.zeros(256, np.int64)
_CLASS[[9, 10, 11, 12, 13, 32]] = 1
_CLASS[48:58], _CLASS[97:123], _CLASS[65:91], _CLASS[128:] = 2, 3, 4, 7
_CLASS[[c for c in range(33, 127) if not _CLASS[c]]] = 6
_CLASS[[ord(c) for c in ".,;:'\"?()-"]] = 5


# Texts with more than this share of characters from scripts without blanks have no words to measure.
MAX_UNSPACED = 0.2


def _unspaced(joined: np.ndarray) -> np.ndarray:
    """Where a character of a script written without blanks starts: Chinese, Japanese, Thai, Lao, Tibetan, Burmese, Khmer."""
    lead, second = joined, np.r_[joined[1:], np.uint8(0)]
    return (
        ((lead >= 0xE3) & (lead <= 0xE9))
        | ((lead == 0xE0) & (second >= 0xB8))
        | ((lead == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F)))
        | ((lead == 0xF0) & (second >= 0xA0) & (second <= 0xB3))
    )


def measures(texts: list[bytes]) -> np.ndarray:
    """The measures of ``RULES`` for each text, in their order; NaN where a text has no basis for one."""
    hashes, words = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), words)
    same = np.r_[False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])][: len(hashes)]
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kinds = _CLASS[joined]
    lengths = np.array([len(text) for text in texts])
    text_of = np.repeat(np.arange(len(texts)), lengths + 1)
    counts = np.bincount(text_of * 8 + kinds, minlength=8 * len(texts)).reshape(-1, 8)
    blank = np.flatnonzero(kinds == 1)
    starts = (joined & 0xC0) != 0x80
    gaps = np.diff(np.r_[0, np.cumsum(starts)[blank]]) - 1
    long = np.bincount(text_of[blank[gaps > 12]], minlength=len(texts))
    inside = np.arange(len(hashes)) - np.repeat(np.cumsum(words) - words, words)
    stretch = np.cumsum(inside % STRETCH == 0)
    order = np.lexsort((hashes, stretch))
    fresh = np.r_[True, (hashes[order][1:] != hashes[order][:-1]) | (stretch[order][1:] != stretch[order][:-1])][: len(order)]
    distinct = np.bincount(owner[order][fresh], minlength=len(texts))
    written = np.bincount(text_of[starts & (kinds != 1)], minlength=len(texts))
    unspaced = np.bincount(text_of[_unspaced(joined)], minlength=len(texts)) > MAX_UNSPACED * written
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.stack(
            [
                counts[:, 6] / lengths,
                counts[:, 4] / (counts[:, 3] + counts[:, 4]),
                np.bincount(owner[same], minlength=len(texts)) / words,
                np.where(unspaced, np.nan, long / words),
                distinct / words,
                np.where(unspaced, np.nan, words),
            ],
            axis=1,
        )


def votes(measured: np.ndarray) -> np.ndarray:
    """Each rule's vote on each text."""
    result = np.full(measured.shape, ABSTAINS)
    for i, (name, (poor, good)) in enumerate(RULES.items()):
        sign = -1 if name in LOW_IS_POOR else 1
        result[sign * measured[:, i] > sign * poor, i] = POOR
        result[sign * measured[:, i] < sign * good, i] = GOOD
    return result


def features(texts: list[bytes], measured: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features as text number, slot and value: byte-class runs, and steps of the measures."""
    joined = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    kinds = _CLASS[joined]
    text_of = np.repeat(np.arange(len(texts)), [len(text) + 1 for text in texts])
    around = np.pad(kinds, (0, 3))
    runs = ((around[:-3] * 8 + around[1:-2]) * 8 + around[2:-1]) * 8 + around[3:]
    pairs, counts = np.unique(text_of * SLOTS + runs % SLOTS, return_counts=True)
    rows, slots = np.divmod(pairs, SLOTS)
    values = counts / np.bincount(text_of, minlength=len(texts))[rows]
    # Step 0 stands for a measure without a basis.
    steps = np.nan_to_num(np.floor(np.log2(measured + 2**-10)) + 11, nan=0).astype(np.int64)
    named = (np.arange(measured.shape[1]) * 64 + steps) * 2654435761 % SLOTS
    several = np.repeat(np.arange(len(texts)), measured.shape[1])
    return np.r_[rows, several], np.r_[slots, named.ravel()], np.r_[np.sqrt(values), np.ones(named.size)]


@dataclass
class LabelModel:
    """Share of good documents, and how each rule votes on poor and good ones."""

    good_share: float
    chances: np.ndarray  # rule, class, vote

    def posterior(self, voted: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is good."""
        rules = np.arange(voted.shape[1])
        by_class = np.log(self.chances[rules[:, None], [[POOR, GOOD]], voted[:, :, None]]).sum(1)
        odds = by_class[:, GOOD] - by_class[:, POOR] + np.log(self.good_share / (1 - self.good_share))
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))

    @classmethod
    def estimate(cls, patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Expectation-maximisation from the distinct vote patterns and their counts.

        Each rule looks for another fault, so the first guess takes documents
        with a vote against them for poor. It also settles which class is which.
        """
        good = np.where((patterns == POOR).any(1), 0.1, 0.9)
        for _ in range(EM_ROUNDS):
            weights = np.stack([(1 - good) * counts, good * counts])
            chances = np.stack(
                [[np.bincount(rule, w, 3) + 1 for w in weights] for rule in patterns.T]
            )
            chances /= chances.sum(-1, keepdims=True)
            # Faults of different kinds rarely meet; without the belief, all but one kind would pass for good.
            seen, believed = weights[1].sum(), BELIEF * counts.sum()
            alarms = (chances[:, GOOD, POOR] * seen + FALSE_ALARMS * believed) / (seen + believed)
            chances[:, GOOD] *= ((1 - alarms) / (1 - chances[:, GOOD, POOR]))[:, None]
            chances[:, GOOD, POOR] = alarms
            model = cls(float((weights[1].sum() + 1) / (weights.sum() + 2)), chances)
            good = model.posterior(patterns)
        return model


def _patterns(documents: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Distinct vote patterns of all documents with their counts."""
    schema = pa.schema([("pattern", pa.int64()), ("n", pa.int64())])
    places = 3 ** np.arange(len(RULES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(3 ** len(RULES), np.int64)
        for batch in batches:
            texts = utf8_texts(batch.column(0))
            for first, last in text_blocks(texts):
                held += np.bincount(votes(measures(texts[first:last])) @ places, minlength=len(held))
        yield record_batch(schema, [np.flatnonzero(held), held[held > 0]])

    counted = documents.select("text").mapInArrow(run, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    found = counted.orderBy("pattern").toArrow()
    return found["pattern"].to_numpy()[:, None] // places % 3, found["n"].to_numpy()


@dataclass
class Scorer:
    """A logistic scorer over hashed features."""

    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes], measured: np.ndarray) -> np.ndarray:
        """Probability that each text is good."""
        rows, slots, values = features(texts, measured)
        total = np.bincount(rows, values * self.weights[slots], len(texts)) + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    @classmethod
    def train(cls, texts: list[bytes], model: LabelModel, rounds: int = 300) -> Scorer:
        """Fit the posterior labels of the texts by gradient descent with momentum."""
        target, found = [np.zeros(0)], [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for first, last in text_blocks(texts):
            measured = measures(texts[first:last])
            target.append(model.posterior(votes(measured)))
            rows, slots, values = features(texts[first:last], measured)
            found.append((rows + first, slots, values))
        target = np.concatenate(target)
        rows, slots, values = (np.concatenate(column) for column in zip(*found))
        scorer, speed = cls(np.zeros(SLOTS), 0.0), np.zeros(SLOTS + 1)
        for _ in range(rounds):
            total = np.bincount(rows, values * scorer.weights[slots], len(texts)) + scorer.bias
            error = (1 / (1 + np.exp(-np.clip(total, -50, 50))) - target) / max(1, len(texts))
            slope = np.r_[np.bincount(slots, values * error[rows], SLOTS) + 1e-5 * scorer.weights, error.sum()]
            speed = 0.9 * speed - 0.3 * slope
            scorer.weights, scorer.bias = scorer.weights + speed[:-1], scorer.bias + speed[-1]
        return scorer


def learn(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> Scorer:
    """Estimate the rules' accuracies from all documents and train the scorer.

    The scorer reads about ``training_rows`` documents, drawn by a hash of
    their ids; the votes of all documents are counted.
    """
    texts = documents.select("text", "doc_id").filter(F.col("text").isNotNull())
    patterns, counts = _patterns(texts)
    if not len(counts):
        return Scorer(np.zeros(SLOTS), 0.0)
    share = min(1.0, training_rows / counts.sum())
    drawn = texts.filter(F.shiftrightunsigned(F.xxhash64(F.lit(29), "doc_id", "text"), 11) * F.lit(2.0**-53) < share)
    # Sorted, so that every run trains on the same rows in the same order.
    sample = drawn.orderBy(F.xxhash64("text")).select("text").toArrow()["text"].combine_chunks()
    return Scorer.train(utf8_texts(sample), LabelModel.estimate(patterns, counts))


def _plain_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without ASCII digits and punctuation, and words per text."""
    return word_hashes([text.decode("utf-8", "replace").lower().encode().translate(_LETTERS) for text in texts])


_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def _listed_insults() -> dict[int, float]:
    """Weights of the listed insults as far as no labels are known, by hash."""
    return dict.fromkeys(word_hashes([word.encode() for word in INSULTS])[0].tolist(), TOXIC_SHARE)


def insult_weights(documents: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> dict[int, float]:
    """Weights of the listed insults and of those found in documents labelled toxic, by hash.

    A weight is the share of the word's labelled documents that are toxic, with
    ``TOXIC_SHARE`` of one more document added.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is ignored). About
    ``labelled_rows`` of its rows are read, drawn by a hash of their ids.
    """
    listed = _listed_insults()
    labels = labels.filter(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows, toxic = labels.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == rows:
        return listed
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(31), "doc_id"), 11) * F.lit(2.0**-53)
    sample = documents.select("doc_id", "text").filter(draw < labelled_rows / rows).join(labels, "doc_id")
    schema = pa.schema([("word", pa.int64()), ("toxic", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, toxic = utf8_texts(batch.column(0)), batch.column(1).to_numpy()
            for first, last in text_blocks(texts):
                hashes, words = _plain_word_hashes(texts[first:last])
                owner = np.repeat(np.arange(first, last), words)
                order = np.lexsort((hashes, owner))
                pairs = np.stack([owner[order], hashes[order].view(np.int64)])
                fresh = np.r_[True, (pairs[:, 1:] != pairs[:, :-1]).any(0)][: len(order)]
                yield record_batch(schema, [pairs[1][fresh], toxic[pairs[0][fresh]]])

    used = sample.select("text", "toxic").mapInArrow(run, "word long, toxic int").groupBy("word")
    # Rarer words cannot reach the surprise asked for, so few rows are left to collect.
    rate = toxic / rows
    often = (F.col("toxic") >= TOXIC_SHARE * F.col("n")) & (F.col("n") >= MIN_SURPRISE / (2 * -np.log(rate)))
    is_listed = F.col("word").isin(np.array(list(listed), np.uint64).view(np.int64).tolist())
    found = used.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).filter(often | is_listed).toArrow()
    words, k, n = found["word"].to_numpy().view(np.uint64), found["toxic"].to_numpy(), found["n"].to_numpy()
    clean = n - k
    surprise = 2 * (k * np.log(np.maximum(k, 1) / (n * rate)) + clean * np.log(np.maximum(clean, 1) / (n * (1 - rate))))
    chosen = (surprise >= MIN_SURPRISE) | np.isin(words, np.array(list(listed), np.uint64))
    return listed | dict(zip(words[chosen].tolist(), ((k + TOXIC_SHARE) / (n + 1))[chosen].tolist()))


def judged(text: Column, scorer: Scorer, insults: dict[int, float] | None = None) -> Column:
    """A struct of ``score`` (probability of good quality), ``insults`` (how many words are insults) and ``toxicity``.

    ``insults`` are weights from ``insult_weights``; without them, the listed
    words count. Toxicity is the insults' weight per word of the text. Null counts as an empty text; texts without words score zero.
    """
    pairs = sorted((_listed_insults() if insults is None else insults).items())
    wanted, weights = np.array([word for word, _ in pairs], np.uint64), np.array([weight for _, weight in pairs])

    @F.arrow_udf("struct<score: double, insults: long, toxicity: double>")
    def judge(column: pa.Array) -> pa.Array:
        texts, scores, found, toxicity = utf8_texts(column), [], [], []
        for first, last in text_blocks(texts):
            block = texts[first:last]
            measured = measures(block)
            scores.append(np.where(measured[:, -1] == 0, 0, scorer.score(block, measured)))
            hashes, words = _plain_word_hashes(block)
            owner = np.repeat(np.arange(len(block)), words)
            insulting = np.isin(hashes, wanted)
            weight = weights[np.searchsorted(wanted, hashes[insulting])]
            found.append(np.bincount(owner[insulting], minlength=len(block)))
            toxicity.append(np.bincount(owner[insulting], weight, len(block)) / np.maximum(words, 1))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate([*scores, []])),
                pa.array(np.concatenate([*found, []]).astype(np.int64)),
                pa.array(np.concatenate([*toxicity, []])),
            ],
            names=["score", "insults", "toxicity"],
        )

    return judge(text)
