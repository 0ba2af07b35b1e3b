import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlake.llm import personal_data
from tickerlake.llm.sequence_tagger import Tagger

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Every leftmost match of the plain patterns that passes its kind's check."""
    found = []
    for order, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match.group() if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            keep = {
                "email": True,
                "ip": kind == "ip" and all(int(n) <= 255 for n in match.group().split(".")),
                "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }[kind]
            if keep:
                found.append((match.start(), match.end(), order))
    return sorted(found, key=lambda s: (s[0], s[2]))


@pytest.fixture(scope="module")
def tagger():
    return personal_data.default_tagger()


def test_rules_equal_plain_patterns():
    rng = random.Random(8)
    pieces = ["a", "b.c", "@", "@x-1.y", ".", "+", "-", " ", "(", ")", "_", "%", "7", "0", "1.2.3.4", "255.", "4111111111111111", "+1 (555) 123-4567", "é", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 14)))
        assert personal_data.rule_spans(text) == plain_spans(text), text


def test_rules_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000 + "@", "1.1." * 80_000, "+1" * 100_000, "a@" * 100_000):
        personal_data.rule_spans(text)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = Tagger.new(3, 0)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    windows, tags = rng.integers(0, 20, (2, 5)), rng.integers(0, 3, (2, 5))

    def loss():
        _, emissions = model._emissions(model._states(windows)[0])
        move, total = model.weights["transition"], 0.0
        for b in range(2):
            scores = emissions[0, b]
            path = emissions[0, b, tags[b, 0]]
            for t in range(1, 5):
                scores = np.log(np.exp(scores[:, None] + move).sum(0)) + emissions[t, b]
                path += move[tags[b, t - 1], tags[b, t]] + emissions[t, b, tags[b, t]]
            total += np.log(np.exp(scores).sum()) - path
        return total / 2

    for name, grad in model.gradients(windows, tags).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        weight = model.weights[name]
        weight[at] += 1e-3
        above = loss()
        weight[at] -= 2e-3
        assert grad[at] == pytest.approx((above - loss()) / 2e-3, rel=0.02), name
        weight[at] += 1e-3


def test_held_out_examples(tagger):
    examples = personal_data.made_up_examples(1000, seed=77)
    texts = [text for text, _ in examples]
    found = personal_data.tagged_spans(texts, [[] for _ in texts], tagger)
    # Spans cut at the start of a text are not whole.
    wanted = [{s for s in spans if s[0] > 0 and personal_data.valid(s[2], text[s[0] : s[1]])} for text, spans in examples]
    right = sum(len(w & set(f)) for w, f in zip(wanted, found))
    assert right >= 0.75 * sum(map(len, wanted))
    assert right >= 0.9 * sum(s[0] > 0 for f in found for s in f)


def test_long_spans_are_found_at_every_offset():
    class Digits:
        """Takes every run of digits and dashes for a phone number."""

        def decode(self, windows):
            inside = np.isin(windows, personal_data.symbols("0-", 2))
            first = inside & ~np.pad(inside, ((0, 0), (1, 0)))[:, :-1]
            return np.where(first, 7, np.where(inside, 8, 0)), np.ones(windows.shape)

    for gap in (3, 8, 25):
        number = ("-" * gap).join("2025550143")  # made up for this test
        for offset in range(90):
            text = "x" * offset + " " + number + " " + "x" * 200
            assert personal_data.tagged_spans([text], [[]], Digits()) == [[(offset + 1, offset + 1 + len(number), 3)]]


def test_spans_apart_have_the_highest_weight():
    spans = [(0, 5, 0, 0.9), (4, 8, 1, 1.0), (8, 12, 2, 0.9), (7, 9, 3, 0.95), (0, 5, 0, 0.9)]
    assert personal_data.best_apart(spans) == [(4, 8, 1), (8, 12, 2)]


def test_columns_and_redaction(documents, tagger):
    # Contacts made up for this test.
    texts = [None, "", "nothing here", "write to jo.do@mail.example.com or +1 (555) 123-4567!", "host 10.0.0.1, version 3.", "é 4111 1111 1111 1111"]
    rows = documents(texts).withColumn("found", F.lit(1))
    found = [r.s for r in rows.orderBy("doc_id").select(personal_data.personal_spans(F.col("text"), tagger).alias("s")).collect()]
    assert [[(texts[i][s.start : s.end], s.kind) for s in r.base] for i, r in enumerate(found) if r.base] == [
        [("jo.do@mail.example.com", "email"), ("+1 (555) 123-4567", "phone")], [("10.0.0.1", "ip")], [("4111 1111 1111 1111", "card")],
    ]
    clean = personal_data.redacted(rows, tagger)
    assert clean.columns == rows.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in clean.collect()}
    assert got[0] == (None, None) and got[1] == ("", None) and got[2] == ("nothing here", None)
    assert got[3] == ("write to <email> or <phone>!", 28)
    assert got[4][0] == "host <ip>, version 3." and got[5][0] == "é <card>"
    assert personal_data.redacted(documents([]), tagger).count() == 0


def test_training_reads_labels_of_whole_texts(monkeypatch):
    seen = []
    monkeypatch.setattr(Tagger, "train", lambda self, windows, tags, epochs, seed: seen.append((windows, tags)))
    text = "word " * 60 + "jo @ mail.example" + " word" * 20
    start = text.index("jo @")
    personal_data.learn([(text, [(start, start + 17, 0)]), ("short", [])])
    windows, tags = seen[0]
    assert len(windows) == len(tags) > 5
    # The span is whole in a window, and every window but the first few of the long text is new.
    assert max((row > 0).sum() for row in tags) == 17
    assert len({row.tobytes() for row in windows}) > 3
