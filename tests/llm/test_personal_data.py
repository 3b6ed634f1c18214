import random
import re
import tracemalloc
from functools import cache

import pytest

from hindcast.llm import personal_data
from hindcast.llm.personal_data import (
    BASE_KINDS,
    KINDS,
    _widen,
    added_spans,
    atoms,
    candidates,
    decode,
    find_personal_data,
    learn,
    luhn,
    pattern_spans,
    regions,
)
from tests.llm.texts import ODD, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """Every pattern run from left to right, failing matches dropped."""
    out = []
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fine = {
                "email": True,
                "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if fine:
                out.append((k, *m.span()))
    return out


def card(rng):
    """An invented number with a right checksum."""
    body = "".join(str(rng.randrange(10)) for _ in range(15))
    return next(body + str(d) for d in range(10) if luhn(body + str(d)))


def entity(rng):
    """Made-up personal data of a random kind."""
    kind = rng.randrange(4)
    return kind, [
        lambda: f"{rng.choice(['ann', 'bo.b', 'x_1'])}{rng.randrange(99)}@mail{rng.randrange(9)}.example.com",
        lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
        lambda: card(rng),
        lambda: f"+{rng.randrange(1, 99)} ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
    ][kind]()


def test_patterns_match_as_written():
    rng = random.Random(9)
    pieces = ["1.2.3.4.5", "256.1.1.1", "a@b", "a@b.c@d.e", "@x.y", "é.z@q.r.", "4111 1111 1111 1111", "+1 (2", "+12345678901", "1-2-3", "..", " ", "\n", "-", "+", "a", "7"]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) if rng.random() < 0.8 else entity(rng)[1] for _ in range(rng.randrange(12)))
        assert pattern_spans(text) == plain_spans(text), text


@pytest.fixture(scope="module")
def weights():
    """Learnt from made-up texts in which the patterns work."""
    rng = random.Random(10)
    texts = [f"{prose(rng, 5)}{entity(rng)[1]} {prose(rng, 5)}" for _ in range(150)]
    texts += [f'{prose(rng, 3)}token = "{rng.randrange(16**39, 16**40):x}" {rng.randrange(10**6)} {prose(rng, 3)}' for _ in range(30)]
    return learn(texts)


def found_in(text, w):
    return {s for r in regions(text) for s in decode(text, *_widen(text, *r), w)}


def test_random_field_finds_held_out_neighbours(weights):
    """It separates entities that patterns can't."""
    rng = random.Random(12)
    right = found = real = 0
    for _ in range(100):
        (k1, a), (k2, b) = entity(rng), entity(rng)
        text = f"word {a} {b} word {rng.randrange(10**8)} "
        truth = {(k1, 5, 5 + len(a)), (k2, 6 + len(a), 6 + len(a) + len(b))}
        got = found_in(text, weights)
        right, found, real = right + len(truth & got), found + len(got), real + 2
    assert right / found > 0.9 and right / real > 0.9


def test_other_ways_of_writing_are_found(weights):
    """Made-up numbers that no pattern matches, and numbers that are no personal data."""
    rng = random.Random(13)
    digits = lambda n: str(rng.randrange(10 ** (n - 1), 10**n))
    forms = {
        3: [lambda: f"({digits(3)}) {digits(3)}-{digits(4)}", lambda: f"{digits(3)}-555-{digits(4)}"],
        2: [lambda: f"{card(rng)[:-1]}{rng.randrange(10)}"],
        4: [lambda: f"{rng.randrange(16**39, 16**40):x}", lambda: f"key{digits(6)}abc{digits(6)}xyz{digits(5)}"],
    }
    for kind, ways in forms.items():
        for way in ways:
            texts = [way() for _ in range(50)]
            hits = sum(found_in(f"please use {t} for this", weights) == {(kind, 11, 11 + len(t))} for t in texts)
            assert hits >= 45, (KINDS[kind], texts[0], hits)
    plain = [f"on {rng.randrange(1990, 2030)}-0{rng.randrange(1, 9)}-1{rng.randrange(9)} at 1{rng.randrange(9)}:4{rng.randrange(9)}" for _ in range(50)]
    plain += [f"version {digits(1)}.{digits(1)}.{digits(2)} of {digits(4)}, {digits(7)} copies" for _ in range(50)]
    assert sum(bool(found_in(t, weights)) for t in plain) <= 5


def test_decoding_equals_trying_all_segmentations(weights, monkeypatch):
    monkeypatch.setattr(personal_data, "BLOCK_ATOMS", 5)
    rng = random.Random(14)
    for _ in range(60):
        text = " ".join(entity(rng)[1] if rng.random() < 0.5 else str(rng.randrange(10 ** rng.randrange(1, 7))) for _ in range(4))
        edges = atoms(text, 0, len(text))
        spans, features = candidates(text, edges, 0, len(edges) - 1)
        scores = (features @ weights.T).max(axis=1)

        @cache
        def best(i):
            """The highest score of any segmentation from atom ``i`` on."""
            if i == len(edges) - 1:
                return 0.0
            return max([best(i + 1)] + [score + best(j) for (a, j), score in zip(spans, scores) if a == i])

        places = {e: k for k, e in enumerate(edges)}
        value = dict(zip(spans, scores))
        assert abs(sum(value[places[a], places[b]] for _, a, b in decode(text, 0, len(text), weights)) - best(0)) < 1e-9


def test_long_tables_and_logs_need_little_memory(weights):
    table = " ".join(str(i * 7919 % 10**6) for i in range(15_000))
    log = "\n".join(f"2025-01-{i % 28 + 1:02d} 12:{i % 60:02d}:05 INFO 10.0.{i % 255}.7 id={i * 7919}" for i in range(2_000))
    for text in (table, log):
        tracemalloc.start()
        base = pattern_spans(text)
        before = tracemalloc.get_traced_memory()[0]
        more = added_spans(text, base, weights)
        used = tracemalloc.get_traced_memory()[1] - before
        tracemalloc.stop()
        assert used < 60 * len(text) and len(more) < 200


def test_whole_texts_are_searched(spark):
    rng = random.Random(11)
    one, two = card(rng), card(rng)
    rows = list(enumerate([*ODD, f"{prose(rng, 3000)} ann1@mail.example.com", f"pay {one} {two} now", "1" * 3000, "a" * 3000 + "@"]))
    rows += [(50 + i, f"{prose(rng, 5)}{entity(rng)[1]} x") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in find_personal_data(docs).collect()}
    for i, text in rows:
        base = plain_spans(text or "") if text != "1" * 3000 else []
        assert got[i].base_spans == ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base)
        assert [got[i][f"n_{k}"] for k in BASE_KINDS] == [sum(s[0] == k for s in base) for k in range(4)]
        assert set(filter(None, got[i].base_spans.split(","))) <= set(got[i].spans.split(","))
    assert got[len(ODD) + 1].spans == "card:4:20,card:21:37"
    assert find_personal_data(docs.limit(0)).count() == 0
