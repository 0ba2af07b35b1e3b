"""Count the tokens of whole texts, encoding only words not met before.

A byte-level tokenizer never joins bytes across the start of a word, so the
tokens of a text are those of its words, each taken with the blank before it.
Two tables hold the token counts of words. One is made from the tokenizer's own
vocabulary, whose entries are the most frequent words, and is sent to all
workers. The other is a cache in each worker, filled by encoding what the first
one lacks. Words never leave the task that reads them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickerlake.llm.common import text_blocks, utf8_texts

# White space as Unicode defines it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the blank before it; white space up to the last one before a word; that last one.
WORD = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]")
# Endings that most often follow a word directly.
ENDINGS = ("", ",", ".")
# Text whose words a worker remembers, and text that it cuts into words at once.
CACHED_CHARACTERS = 8 << 20
STRETCH = 1 << 20


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """A text in parts of about ``size`` characters, cut before a blank that follows a word."""
    cut = re.compile(f"(?<=[^{WHITE}]) ")
    first = 0
    while len(text) - first > size:
        found = cut.search(text, first + size)
        if not found:
            break
        yield text[first : found.start()]
        first = found.start()
    yield text[first:]


def frequent_words(tokenizer: Tokenizer) -> dict[str, int]:
    """Token counts of the vocabulary's words, alone and with usual endings."""
    entries = (tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size(with_added_tokens=False)))
    words = [entry + ending for entry in entries if "\ufffd" not in entry and WORD.fullmatch(entry) for ending in ENDINGS]
    words = [word for word in dict.fromkeys(words) if WORD.fullmatch(word)]
    return dict(zip(words, map(len, tokenizer.encode_batch_fast(words, add_special_tokens=False))))


class Counter:
    """Counts tokens with a table of frequent words and a cache of the others."""

    def __init__(self, model: str, frequent: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(model)
        special = [re.escape(token["content"]) for token in json.loads(model)["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.frequent = frequent
        self.cached: dict[str, int] = {}
        self.characters = 0

    def _parts(self, text: str) -> tuple[list[str], int]:
        """What stands between special tokens written out in a text, and their number."""
        parts = self.special.split(text) if self.special else [text]
        return parts, len(parts) - 1

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        totals = []
        for text in texts:
            parts, total = self._parts(text)
            for part in parts:
                for stretch in stretches(part):
                    total += self._count_words(WORD.findall(stretch))
            totals.append(total)
        return totals

    def _count_words(self, words: list[str]) -> int:
        counts = list(map(self.frequent.get, words))
        if None not in counts:
            return sum(counts)
        rare = [word for word, count in zip(words, counts) if count is None]
        new = list({word for word in rare if word not in self.cached})
        if new:
            if self.characters > CACHED_CHARACTERS:
                self.cached, self.characters = {}, 0
                new = list(set(rare))
            self.cached.update(zip(new, map(len, self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            self.characters += sum(map(len, new))
        return sum(filter(None, counts)) + sum(map(self.cached.__getitem__, rare))


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text, as a column; null counts as empty.

    ``tokenizer_file`` is the JSON file of a byte-level tokenizer without a
    normaliser. It is read here and sent to the workers. Special tokens are
    neither added at the start or end nor cut off; written out in a text, each
    counts as one token. Bytes that are not UTF-8 count as replacement characters.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    parts = json.loads(model)
    before = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError(f"not a plain byte-level tokenizer: {tokenizer_file}")
    parts["truncation"] = parts["padding"] = None
    model = json.dumps(parts)
    frequent = frequent_words(Tokenizer.from_str(model))

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = Counter(model, frequent)
        for batch in batches:
            texts = utf8_texts(batch)
            counts = []
            for first, last in text_blocks(texts):
                counts += counter.count([text.decode("utf-8", "replace") for text in texts[first:last]])
            yield pa.array(counts, pa.int64())

    return counted(text)
