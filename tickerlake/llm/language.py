"""Name the language of texts and of the passages within mixed-language texts.

Scores come from letter trigrams counted in labelled texts. For each word, the
script of its first letter narrows the languages it can belong to, and each
candidate gets the sum of its trigrams' log-probabilities. A Viterbi pass over
the words of a text, with a penalty for switching language, then labels every
word; neighbouring words with the same label form a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.common import record_batch, text_blocks

UNDETERMINED = "und"
# Trigrams share this many counters for each language.
SLOTS = 1 << 16
# Log-probability lost at each change of language.
SWITCH_PENALTY = 12.0
# A language uses a script that at least this share of its letters is from.
SCRIPT_SHARE = 0.01

# Texts with fewer letters are too short to tell a language from random letters.
JUDGED_LETTERS = 50
# How far a text may lie from the usual text of its language towards random letters.
TOWARDS_RANDOM = 2 / 3

# Unicode ranges of scripts, by first code point; letters before the first are Latin too.
SCRIPT_STARTS = {
    0x0041: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew",
    0x0600: "Arabic", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati",
    0x0B00: "Odia", 0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam",
    0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar",
    0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "Other", 0x1E00: "Latin",
    0x1F00: "Greek", 0x2000: "Other", 0x3040: "Kana", 0x3100: "Other", 0x3400: "Han", 0xA000: "Other",
    0xAC00: "Hangul", 0xD7B0: "Other", 0xF900: "Han", 0xFB00: "Other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))


@cache
def _script_of_letter() -> np.ndarray:
    """For every code point, one plus the number of its script, or zero if it is no letter."""
    table = np.zeros(0x110000, np.uint8)
    bounds = [0, *list(SCRIPT_STARTS)[1:], len(table)]
    for first, last, script in zip(bounds, bounds[1:], SCRIPT_STARTS.values()):
        table[first:last] = SCRIPTS.index(script) + 1
    table[[not chr(c).isalpha() for c in range(len(table))]] = 0
    return table


@dataclass
class Words:
    """The words (runs of letters) of several texts."""

    grams: np.ndarray  # trigram slot of every letter
    first_letter: np.ndarray  # of each word, as a position in grams
    script: np.ndarray  # of each word
    text: np.ndarray  # number of the text that each word is from
    start: np.ndarray  # offset of each word in its text
    end: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        # A letter keeps its offset when it has no lower case of the same length.
        lower = [low if len(low := text.lower()) == len(text) else text for text in texts]
        codes = np.frombuffer("\n".join([*lower, ""]).encode("utf-32-le", "replace"), np.uint32)
        scripts = _script_of_letter()[codes]
        letters = np.flatnonzero(scripts)
        known = np.where(scripts > 0, codes, 0)
        around = np.pad(known, 1)
        grams = (around[letters] * 31 + known[letters]) * 131 + around[letters + 2]
        grams = (grams * np.uint32(2654435761)) >> np.uint32(16)
        begins = np.flatnonzero(np.r_[True, np.diff(letters) > 1][: len(letters)])
        offsets = np.r_[0, np.cumsum([len(text) + 1 for text in texts])]
        start = letters[begins]
        end = letters[np.r_[begins[1:], len(letters)] - 1] + 1 if len(letters) else start
        text = np.searchsorted(offsets, start, "right") - 1
        return cls(grams, begins, scripts[start] - 1, text, start - offsets[text], end - offsets[text])


@dataclass
class LanguageModel:
    """Trigram log-probabilities (slot by language) and the scripts of each language."""

    languages: list[str]
    scores: np.ndarray
    uses_script: np.ndarray  # script by language
    switch_penalty: float = SWITCH_PENALTY

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-probability of each word in each language; excluded languages lose heavily."""
        scores = np.add.reduceat(self.scores[words.grams], words.first_letter, axis=0)
        candidates = self.uses_script[words.script]
        scores[~candidates & candidates.any(axis=1, keepdims=True)] -= 1e6
        scores[~candidates.any(axis=1)] = 0
        return scores

    def labels(self, words: Words) -> np.ndarray:
        """Language number of each word on the best path through its text."""
        scores = self.word_scores(words)
        firsts = np.flatnonzero(np.r_[True, np.diff(words.text) > 0])
        lengths = np.diff(np.r_[firsts, len(scores)])
        order = np.argsort(-lengths, kind="stable")
        firsts, lengths = firsts[order], lengths[order]
        # All texts advance together, one word a step; the longest come first.
        running = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        best = np.zeros((len(firsts), len(self.languages)), np.float64)
        came_from = np.empty(scores.shape, np.int16)
        own = np.arange(len(self.languages), dtype=np.int16)
        for step, n in enumerate(running):
            at, reached = firsts[:n] + step, best[:n]
            top = reached.argmax(axis=1)
            switched = reached[np.arange(n), top][:, None] - self.switch_penalty
            stays = reached >= switched
            came_from[at] = np.where(stays, own, top[:, None])
            best[:n] = np.where(stays, reached, switched) + scores[at]
        state, labels = best.argmax(axis=1), np.empty(len(scores), np.int16)
        for step in range(len(running) - 1, -1, -1):
            n = running[step]
            at = firsts[:n] + step
            labels[at] = state[:n]
            state[:n] = came_from[at, state[:n]]
        return labels

    def least_fit(self) -> np.ndarray:
        """The mean log-probability of its letters that a text of each language should reach."""
        usual = (np.exp(self.scores) * self.scores).sum(axis=0)
        scripts, rng = _script_of_letter(), np.random.default_rng(1)
        least = np.full(len(self.languages), -np.inf)
        for i, used in enumerate(self.uses_script.T):
            fits = []
            for script in np.flatnonzero(used):
                # Lower-case letters, the first of a script being the most common ones.
                letters = [c for c in map(chr, np.flatnonzero(scripts == script + 1)) if c == c.lower()][:26]
                words = Words.of([" ".join("".join(rng.choice(letters, 6)) for _ in range(2000))])
                fits.append(self.scores[words.grams, i].mean())
            if fits:
                least[i] = usual[i] + TOWARDS_RANDOM * (max(fits) - usual[i])
        return least

    def fitting(self, texts: list[str], least: np.ndarray) -> np.ndarray:
        """False for texts of random letters: those that fit none of the languages using their script."""
        words = Words.of(texts)
        if not len(words.text):
            return np.ones(len(texts), bool)
        length = np.diff(np.r_[words.first_letter, len(words.grams)])
        known = self.uses_script[words.script].any(axis=1)
        scores = np.add.reduceat(self.scores[words.grams], words.first_letter, axis=0)
        firsts = np.flatnonzero(np.r_[True, np.diff(words.text) > 0])
        letters, sums = np.zeros(len(texts)), np.zeros((len(texts), len(self.languages)))
        letters[words.text[firsts]] = np.add.reduceat(np.where(known, length, 0), firsts)
        sums[words.text[firsts]] = np.add.reduceat(np.where(known[:, None], scores, 0), firsts, axis=0)
        return (letters < JUDGED_LETTERS) | (sums >= least * letters[:, None]).any(axis=1)

    def identify(self, texts: list[str]) -> tuple[list[str], np.ndarray, list[list[dict]]]:
        """Language, share of letters in it, and labelled spans of each text."""
        names, shares = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        spans: list[list[dict]] = [[] for _ in texts]
        words = Words.of(texts)
        if not len(words.text):
            return names, shares, spans
        labels = self.labels(words)
        letters = np.zeros((len(texts), len(self.languages)))
        np.add.at(letters, (words.text, labels), words.end - words.start)
        for i in np.unique(words.text).tolist():
            names[i] = self.languages[letters[i].argmax()]
        shares = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
        begins = np.flatnonzero(np.r_[True, (np.diff(words.text) > 0) | (np.diff(labels) != 0)])
        ends = np.r_[begins[1:], len(labels)] - 1
        for i, start, end, label in zip(
            words.text[begins].tolist(), words.start[begins].tolist(), words.end[ends].tolist(), labels[begins].tolist()
        ):
            spans[i].append({"start": start, "end": end, "lang": self.languages[label]})
        return names, shares, spans


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count letter trigrams and scripts over all labelled rows.

    Rows without a text or a language are ignored; with no others, ``und`` is the
    only language. What reaches the driver is
    at most one number for each language, slot and script.
    """
    schema = pa.schema([("lang", pa.string()), ("slot", pa.int32()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for first, last in text_blocks(texts):
                words = Words.of(texts[first:last])
                length = np.diff(np.r_[words.first_letter, len(words.grams)])
                for name in set(langs[first:last]):
                    chosen = (langs[first:last] == name)[words.text]
                    slots = words.grams[np.repeat(chosen, length)]
                    scripts = np.repeat(words.script[chosen], length[chosen]).astype(np.int64) + SLOTS
                    held = counts.setdefault(name, np.zeros(SLOTS + len(SCRIPTS), np.int64))
                    held += np.bincount(np.r_[slots, scripts].astype(np.int64), minlength=len(held))
        for name, held in counts.items():
            slots = np.flatnonzero(held)
            yield record_batch(schema, [[name] * len(slots), slots.astype(np.int32), held[slots]])

    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    counted = (
        rows.mapInArrow(run, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    languages, column = np.unique(np.array(counted["lang"].to_pylist(), "U"), return_inverse=True)
    counts = np.zeros((SLOTS + len(SCRIPTS), max(1, len(languages))))
    counts[counted["slot"].to_numpy(), column] = counted["n"].to_numpy()
    grams, scripts = counts[:SLOTS] + 0.5, counts[SLOTS:]
    return LanguageModel(
        languages.tolist() or [UNDETERMINED],
        np.log(grams / grams.sum(axis=0)).astype(np.float32),
        scripts > SCRIPT_SHARE * scripts.sum(axis=0),
    )


def identified(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, ``score`` (share of letters in that language) and ``spans``.

    Texts that are null or have no letter get the language ``und`` and score
    zero. Spans carry character offsets, end exclusive.
    """

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>")
    def identify(column: pa.Array) -> pa.Array:
        texts = [text or "" for text in column.to_pylist()]
        names, shares, spans = [], [], []
        for first, last in text_blocks(texts):
            found = model.identify(texts[first:last])
            names += found[0]
            shares.append(found[1])
            spans += found[2]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([*shares, []])), pa.array(spans, kind)],
            names=["lang", "score", "spans"],
        )

    return identify(text)


def in_some_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents written in some language; a missing ``lang`` is filled in.

    Texts without letters go, and so do those of at least ``JUDGED_LETTERS``
    letters that are as improbable as random ones in every known language. Texts
    in a script that no known language uses stay, as they cannot be judged.
    """
    least = model.least_fit()

    @F.arrow_udf("string")
    def language(column: pa.Array) -> pa.Array:
        texts, found = [text or "" for text in column.to_pylist()], []
        for first, last in text_blocks(texts):
            names, _, spans = model.identify(texts[first:last])
            fits = model.fitting(texts[first:last], least)
            found += [name if held and fit else None for name, held, fit in zip(names, spans, fits)]
        return pa.array(found, pa.string())

    # Spark would work out a deterministic function twice: for the filter and for the column.
    found = language.asNondeterministic()("text").alias("found")
    rows = documents.select(F.struct("*").alias("document"), found).filter("found is not null")
    columns = [
        F.coalesce("document.lang", "found").alias("lang") if name == "lang" else F.col("document")[name].alias(name)
        for name in documents.columns
    ]
    return rows.select(*columns)
