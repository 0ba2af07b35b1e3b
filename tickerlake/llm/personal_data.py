"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Fixed rules find the usual forms. A character tagger (see ``sequence_tagger``)
adds other written forms, such as phone numbers without a country code. It
reads overlapping windows around digits and @ signs that no rule has claimed,
and longer ones where a span does not fit; where windows disagree, the set of spans that do not overlap with the highest
total probability is kept for the whole text. Every span it adds must hold as
many digits as its kind needs and pass the kind's checksum or ranges.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.sequence_tagger import Tagger, symbols

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match always starts at the first digit of its run, which keeps the search linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")

WINDOW, STRIDE = 80, 40
# Windows that go through the network at once.
WINDOWS_AT_ONCE = 1024
# Mean probability of its characters' tags that an added span needs.
MIN_PROBABILITY = 0.9
# Made-up examples that the tagger learns from, and passes over them.
EXAMPLES, EPOCHS = 6000, 6
# No card or phone number has more digits, and no address more characters.
MOST_DIGITS, LONGEST_EMAIL = 19, 320

Span = tuple[int, int, int]  # start, end (exclusive), number of the kind


def passes_luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def valid(kind: int, text: str) -> bool:
    """Whether digits, ranges and checksum fit the kind."""
    numbers = re.findall("[0-9]+", text)
    digits = "".join(numbers)
    if KINDS[kind] == "email":
        return "." in text.partition("@")[2]
    if KINDS[kind] == "ip":
        return len(numbers) == 4 and all(len(n.lstrip("0")) <= 3 and int(n) <= 255 for n in numbers)
    if KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def _emails(text: str) -> list[Span]:
    """Leftmost matches of local part, @ and domain, found from the @ signs."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free, 0))
        at = text.find("@", free)
    return found


def rule_spans(text: str) -> list[Span]:
    """Spans of the usual forms, by start, then kind. Kinds may overlap each other."""
    found = _emails(text)
    for kind, pattern in ((1, IP), (2, CARD), (3, PHONE)):
        found += [(*m.span(), kind) for m in pattern.finditer(text) if valid(kind, m.group())]
    return sorted(found, key=lambda span: (span[0], span[2]))


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Short texts with labelled personal data, all made up for training.

    Contacts are written in usual and unusual forms, among words and numbers
    that are not personal: versions, dates, times, prices, keys and ids.
    """
    rng = np.random.default_rng(seed)
    pick = lambda options: options[rng.integers(len(options))]
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    word = lambda: "".join(pick("aeinorstlé") for _ in range(rng.integers(1, 11)))
    octets = lambda: [str(n) for n in rng.integers(1, 256, 4)]

    def card() -> str:
        body = digits(15)
        number = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return pick(["", " ", "-", ".", "/"]).join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return pick(["", "", "+1 ", "+44 "]) + pick(
            [f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}", f"({a}) {b} {c}", f"{a}/{b}-{c}"]
        )

    makers = (
        lambda: f"{word()}{pick(['', '.', '_'])}{digits(2)}{pick(['@', '@', ' @ ', '@ '])}{word()}.{pick(['com', 'example.org'])}",
        lambda: pick([".", ".", " . "]).join(octets()),
        card,
        phone,
    )
    others = (
        lambda: f"{pick(['version', 'v'])} {digits(1)}.{digits(1)}.",
        lambda: f"20{digits(2)}-{digits(2)}-{digits(2)}" + pick(["", f" {digits(2)}:{digits(2)}:{digits(2)}"]),
        lambda: f"{digits(rng.integers(1, 4))},{digits(2)}",
        lambda: '"' + "".join(pick("0123456789abcdef") for _ in range(40)) + '"',
        lambda: digits(rng.integers(1, 30)),
        lambda: f"{digits(4)} {digits(4)}",
        lambda: f"@{word()}",
        lambda: ".".join(digits(2) for _ in range(3)),
    )
    examples = []
    for _ in range(count):
        text, spans = "", []
        while len(text) < WINDOW:
            draw = rng.random()
            if draw < 0.12:
                kind = int(rng.integers(4))
                piece = makers[kind]()
                spans.append((len(text), len(text) + len(piece), kind))
            else:
                piece = pick(others)() if draw < 0.25 else pick([str.lower, str.capitalize, str.upper])(word())
            text += piece + pick([" ", " ", " ", ", ", ".\n", "### ", "!! ", " | "])
        # Start anywhere, so that windows cut spans as they do in long texts.
        cut = int(rng.integers(0, 30)) * int(rng.integers(0, 2))
        examples.append(_window_of(text, spans, cut))
    return examples


def _window_of(text: str, spans: list[Span], start: int) -> tuple[str, list[Span]]:
    """The window of a text that begins at ``start``, with what it holds of each span."""
    inside = [(max(0, a - start), min(b - start, WINDOW), kind) for a, b, kind in spans if a < start + WINDOW and b > start]
    return text[start : start + WINDOW], inside


def _tags(spans: list[Span]) -> np.ndarray:
    """Tag numbers: zero outside, then a first and an inner tag for each kind."""
    tags = np.zeros(WINDOW, np.int64)
    for start, end, kind in spans:
        tags[start:end] = 2 + 2 * kind
        tags[start : start + 1] = 1 + 2 * kind
    return tags


def learn(examples: list[tuple[str, list[Span]]], epochs: int = EPOCHS, seed: int = 1) -> Tagger:
    """Train a tagger on texts with labelled spans, in overlapping windows that cover each text."""
    tagger = Tagger.new(1 + 2 * len(KINDS), seed)
    cut = [
        _window_of(text, spans, start)
        for text, spans in examples
        for start in range(0, max(len(text) - WINDOW, 0) + STRIDE, STRIDE)
        if start == 0 or start + WINDOW - STRIDE < len(text)
    ]
    windows = np.stack([symbols(text, WINDOW) for text, _ in cut])
    tagger.train(windows, np.stack([_tags(spans) for _, spans in cut]), epochs, seed)
    return tagger


@cache
def default_tagger() -> Tagger:
    """The tagger trained on the made-up examples; every run gives the same."""
    return learn(made_up_examples(EXAMPLES, seed=1))


def _window_spans(tags: np.ndarray, chances: np.ndarray) -> list[tuple[int, int, int, float]]:
    """Spans of one window's tags with the mean probability of their characters."""
    found = []
    for start in np.flatnonzero(tags % 2 == 1).tolist():
        inner, end = tags[start] + 1, start + 1
        while end < len(tags) and tags[end] == inner:
            end += 1
        found.append((start, end, int(tags[start]) // 2, float(chances[start:end].mean())))
    return found


def best_apart(spans: list[tuple[int, int, int, float]]) -> list[Span]:
    """The spans that do not overlap with the highest total weight."""
    spans = sorted(set(spans), key=lambda s: (s[1], s[0], s[2]))
    ends = [s[1] for s in spans]
    total, take = [0.0], []
    for i, (start, _, _, weight) in enumerate(spans):
        before = int(np.searchsorted(ends[:i], start, "right"))
        take.append((total[before] + weight > total[i], before))
        total.append(max(total[i], total[before] + weight))
    chosen, i = [], len(spans)
    while i:
        taken, before = take[i - 1]
        if taken:
            chosen.append(spans[i - 1][:3])
        i = before if taken else i - 1
    return chosen[::-1]


def _may_go_on(kind: int, text: str) -> bool:
    """Whether a span that starts or ends with this piece can still be valid."""
    if KINDS[kind] == "email":
        return len(text) <= LONGEST_EMAIL
    return len(re.findall("[0-9]", text)) <= MOST_DIGITS


def tagged_spans(texts: list[str], known: list[list[Span]], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger adds to the known ones of each text."""
    places = []
    for i, text in enumerate(texts):
        claimed, spans = 0, iter([*known[i], (len(text) + 1, 0, 0)])
        span = next(spans)
        windows = set()
        for match in TRIGGER.finditer(text):
            while span[0] <= match.start():
                claimed, span = max(claimed, span[1]), next(spans)
            if match.start() >= claimed:
                windows |= {match.start() // STRIDE, max(0, match.start() // STRIDE - 1)}
        places += [(i, window * STRIDE) for window in sorted(windows)]
    proposed: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
    length = WINDOW
    while places:
        whole, cut = set(), []
        at_once = max(1, WINDOWS_AT_ONCE * WINDOW // length)
        for first in range(0, len(places), at_once):
            block = places[first : first + at_once]
            tags, chances = tagger.decode(np.stack([symbols(texts[i][at : at + length], length) for i, at in block]))
            for (i, at), row, chance in zip(block, tags, chances):
                for start, end, kind, weight in _window_spans(row, chance):
                    content = texts[i][at + start : at + end]
                    edges = [at] * (start == 0 and at > 0) + [at + length] * (end == length and at + length < len(texts[i]))
                    if edges:
                        cut.append((i, at + start, at + end, kind, edges))
                        continue
                    whole |= {(i, place, kind) for place in range(at + start, at + end)}
                    if weight >= MIN_PROBABILITY:
                        start += len(content) - len(content.lstrip())
                        proposed[i].append((at + start, at + start + len(content.strip()), kind, weight))
        # A span cut by a window's edge is whole in the next window, or else in one twice as long around the edge.
        places = sorted(
            {
                (i, window * length)
                for i, start, end, kind, edges in cut
                if not {(i, start, kind), (i, end - 1, kind)} <= whole and _may_go_on(kind, texts[i][start:end])
                for edge in edges
                for window in (edge // length, max(0, edge // length - 1))
            }
        )
        length *= 2
    added = []
    for text, spans, candidates in zip(texts, known, proposed):
        fits = [
            c for c in candidates
            if valid(c[2], text[c[0] : c[1]]) and not any(a < c[1] and c[0] < b for a, b, _ in spans)
        ]
        added.append(best_apart(fits))
    return added


def without_spans(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``<email>``; overlapping ones together."""
    pieces, free = [], 0
    for start, end, kind in sorted(spans):
        if start >= free:
            pieces += [text[free:start], f"<{KINDS[kind]}>"]
        free = max(free, end)
    return "".join([*pieces, text[free:]])


def personal_spans(text: Column, tagger: Tagger | None = None) -> Column:
    """A struct of the spans found by rule (``base``) and by the tagger (``added``), and ``redacted``.

    Spans are structs of ``start``, ``end`` (exclusive, in characters) and
    ``kind``, by start, then in the order of ``KINDS``. ``redacted`` is the text
    with all of them replaced by their kinds, or null if there are none. Null
    counts as empty. Texts without digits and @ signs hold no personal data of
    these kinds and are passed over.
    """
    tagger = tagger or default_tagger()
    span = "array<struct<start: long, end: long, kind: string>>"

    @F.arrow_udf(f"struct<base: {span}, added: {span}, redacted: string>")
    def find(column: pa.Array) -> pa.Array:
        rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False))
        texts = column.take(pa.array(rows)).to_pylist()
        base = [rule_spans(text) for text in texts]
        added = tagged_spans(texts, base, tagger)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        result = []
        for found in (base, added):
            lists: list[list[dict]] = [[] for _ in range(len(column))]
            for i, spans in zip(rows.tolist(), found):
                lists[i] = [{"start": a, "end": b, "kind": KINDS[k]} for a, b, k in spans]
            result.append(pa.array(lists, kind))
        redacted = [None] * len(column)
        for i, text, *spans in zip(rows.tolist(), texts, base, added):
            if any(spans):
                redacted[i] = without_spans(text, sum(spans, []))
        return pa.StructArray.from_arrays([*result, pa.array(redacted, pa.string())], names=["base", "added", "redacted"])

    return find(text)


def redacted(documents: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind, such as ``<email>``.

    Where a text changes, ``n_chars`` is brought up to date; all else stays as it is.
    """
    rows = documents.select(F.struct("*").alias("document")).withColumn(
        "changed", personal_spans(F.col("document.text"), tagger)["redacted"]
    )
    columns = {name: F.col("document")[name] for name in documents.columns}
    if "n_chars" in columns:
        columns["n_chars"] = F.coalesce(F.char_length("changed"), columns["n_chars"])
    columns["text"] = F.coalesce("changed", columns["text"])
    return rows.select(*(column.alias(name) for name, column in columns.items()))
