"""Finding personal data: exact patterns first, then a semi-Markov conditional random field for what they miss.

Patterns take the longest match and drop it when it fails its test, so two card
numbers side by side, a card number with a typing error or a phone number
without its country are lost, and passwords have no pattern.  The random field
scores whole candidate spans and chooses boundaries and kinds together.  It
learns from what the patterns find, from copies of that written in other ways,
and from numbers that are no personal data, such as dates.
"""

from __future__ import annotations

import random
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds that patterns find, and one that only the random field adds.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
SIGNS = re.compile(r"[0-9@]+")
ATOMS = re.compile(r"[0-9A-Za-z]+|[^0-9A-Za-z]")
#: A number in groups, as phone numbers are written without a country, and words that announce one.
GROUPED = re.compile(r"(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-]{0,2}[0-9]{2,5}){1,4}")
CALLED = re.compile(r"(?:call|fax|mobile|phone|tel)[.: ]*$", re.IGNORECASE)
#: A name that announces a secret.
NAMED = re.compile(r"(?:key|passw(?:or)?d|pwd|secret|token)[\"' ]*[=:][\"' ]*$", re.IGNORECASE)
SECRET_LENGTH = 20
#: Ways to write numbers that are no personal data; digits stand for any digit.
PLAIN_NUMBERS = (
    "2024-05-17", "2024-05-17 09:30", "2024-05-17T09:30:00", "17.05.2024 09:30", "17/05/2024", "09:30:00", "12,345,678.90", "12 345 678",
    "1234567890", "123456", "3.14159265", "2.0.1", "10 20 30 40 50", "1 2 3 4 5 6 7 8 9", "100-200 300-400",
    "1234 5678 9012 3456 7890 1234 5678 9012", "123 456 789 123 456 789 123 456", "12345 67890 12345 67890 12345",
)
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Atoms (runs of letters and digits, single other characters) in one entity at most.
LONGEST = 17
#: Atoms whose candidate spans are held at once.
BLOCK_ATOMS = 4096
#: Signs this near belong to one region, which reaches this many characters beyond them.
GAP, MARGIN = 8, 40

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(s: str) -> str:
    return "".join(re.findall("[0-9]+", s))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost e-mail addresses, found from each @ so that long words cost no more than their length."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of all matches that pass their test, by kind and start."""
    out = [(0, a, b) for a, b in _emails(text)]
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return out


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and @ that may hold personal data."""
    first = last = None
    for m in SIGNS.finditer(text):
        if first is not None and m.start() - last > GAP:
            yield first, last
            first = None
        first, last = m.start() if first is None else first, m.end()
    if first is not None:
        yield first, last


def _widen(text: str, first: int, last: int) -> tuple[int, int]:
    """Take in the rest of the words at both ends, and an opening plus sign or bracket."""
    start, end = first, last
    while start > 0 and first - start < MARGIN and text[start - 1] in LOCAL:
        start -= 1
    while end < len(text) and end - last < MARGIN and text[end] in LOCAL:
        end += 1
    return start - (text[start - 1 : start] == "("), end


def _named(text: str, a: int) -> bool:
    """Whether the text before ``a`` announces a secret."""
    return NAMED.search(text[max(0, a - 24) : a]) is not None


def span_features(text: str, a: int, b: int) -> list[float]:
    """What is true of the span as a whole, and of its surroundings."""
    s = text[a:b]
    digits = _digits(s)
    before, after = text[a - 1 : a], text[b : b + 1]
    letters = any(c.isalpha() for c in s)
    parts = s.split(".")
    dotted = not letters and len(parts) == 4 and all(p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
    card = 13 <= len(digits) <= 19 and CARD.fullmatch(s) is not None
    mixed = letters and digits != "" and len(s) >= SECRET_LENGTH and s.isalnum()
    return [
        1.0,
        float(EMAIL.fullmatch(s) is not None),
        float(dotted),
        float(card and luhn(digits)),
        float(9 <= len(digits) <= 15 and PHONE.fullmatch(s) is not None and s.count("(") == s.count(")")),
        float(mixed),
        float(letters and "@" not in s and not mixed),
        float(before.isalnum() or after.isalnum()),
        float(after in (".", "-", "@", ":") and text[b + 1 : b + 2].isalnum()),
        float(before in (".", "-", "/", ":", ",") and text[a - 2 : a - 1].isalnum()),
        float(len(digits) < 4 and "@" not in s),
        max(0.0, len(digits) - 12) / 4 if s[:1] == "+" else 0.0,
        float(s.count(" ")) / 2,
        float(card and 15 <= len(digits) <= 16),
        float(9 <= len(digits) <= 12 and not dotted and not s.isdigit() and GROUPED.fullmatch(s) is not None),
        float(9 <= len(digits) <= 12 and CALLED.search(text[max(0, a - 12) : a]) is not None),
        float(mixed and _named(text, a)),
        # One of many numbers in a row, as in a table.
        float((before == " " and text[a - 2 : a - 1].isdigit()) + (after == " " and text[b + 1 : b + 2].isdigit())),
        # A date begins with a year or ends in one, or has a time behind it.
        float(re.match("(?:19|20)[0-9][0-9]-[01][0-9]-", s) is not None or re.match("[0-3]?[0-9][./-][01]?[0-9][./-](?:19|20)", s) is not None),
    ]


FEATURES = len(span_features("", 0, 0))


def atoms(text: str, start: int, end: int) -> array:
    """Where the atoms of a stretch begin, and its end."""
    return array("q", [*(m.start() for m in ATOMS.finditer(text, start, end)), end])


def candidates(text: str, edges: array, first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Spans that begin at atoms ``first`` to ``last`` and could be an entity, with their features."""
    spans, features = [], []
    for i in range(first, last):
        opening = text[edges[i]]
        if not (opening.isalnum() or opening in "+("):
            continue
        digits, letters, sign = 0, False, False
        for j in range(i + 1, min(i + LONGEST, len(edges) - 1) + 1):
            atom = text[edges[j - 1] : edges[j]]
            sign |= atom == "@"
            if atom.isdigit():
                digits += len(atom)
            elif atom.isalnum():
                letters = True
            if not sign and (digits > 19 and not letters or atom.isspace() and letters):
                break
            if edges[j] - edges[i] >= 7 and atom.isalnum() and (sign or not letters or (j == i + 1 and len(atom) >= SECRET_LENGTH)):
                spans.append((i, j))
                features.append(span_features(text, edges[i], edges[j]))
    return spans, np.array(features, dtype=float).reshape(-1, FEATURES)


@dataclass
class Lattice:
    """All candidate spans of a short stretch, for learning."""

    edges: array
    spans: list[tuple[int, int]]
    features: np.ndarray


def lattice(text: str, start: int, end: int) -> Lattice:
    edges = atoms(text, start, end)
    return Lattice(edges, *candidates(text, edges, 0, len(edges) - 1))


def _prior() -> np.ndarray:
    """Starting weights, kinds by features: each kind by its own form, all else discouraged."""
    w = np.zeros((len(KINDS), FEATURES))
    w[:, 0], w[:, 6:11] = -4.0, -2.0
    w[np.arange(len(KINDS)), np.arange(1, 1 + len(KINDS))] = 8.0
    w[KINDS.index("secret"), 1 + KINDS.index("secret")] = 0.0
    return w


def fit(examples: list[tuple[Lattice, set[tuple[int, int, int]]]], rounds: int = 8, rate: float = 0.3) -> np.ndarray:
    """Weights that maximise the likelihood of the labelled segmentations, starting from and held near the prior."""
    prior = _prior()
    w, seen = prior.copy(), np.full_like(prior, 1e-2)
    for _ in range(rounds):
        for lat, truth in examples:
            if not lat.spans:
                continue
            n, scores = len(lat.edges) - 1, lat.features @ w.T
            best = np.logaddexp.reduce(scores, axis=1)
            ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
            ahead[0] = back[n] = 0.0
            into: dict[int, list[int]] = {}
            for k, (_, j) in enumerate(lat.spans):
                into.setdefault(j, []).append(k)
            for j in range(1, n + 1):
                ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[lat.spans[k][0]] + best[k] for k in into.get(j, ()))])
            out: dict[int, list[int]] = {}
            for k, (i, _) in enumerate(lat.spans):
                out.setdefault(i, []).append(k)
            for i in range(n - 1, -1, -1):
                back[i] = np.logaddexp.reduce([back[i + 1], *(back[lat.spans[k][1]] + best[k] for k in out.get(i, ()))])
            ends = np.array(lat.spans)
            chance = np.exp(scores + (ahead[ends[:, 0]] + back[ends[:, 1]] - ahead[n])[:, None])
            real = np.array([[float((t, i, j) in truth) for t in range(len(KINDS))] for i, j in lat.spans])
            slope = (real - chance).T @ lat.features - 1e-3 * (w - prior)
            seen += slope * slope
            w += rate * slope / np.sqrt(seen)
    return w


def decode(text: str, start: int, end: int, w: np.ndarray) -> list[Span]:
    """The best segmentation's entities of a stretch as (kind, start, end), from its end to its start.

    Candidates are scored in blocks and forgotten; only the best way to each
    atom is kept, so a stretch of any length needs a few bytes a character.
    """
    edges = atoms(text, start, end)
    n = len(edges) - 1
    best, origin, chosen = array("d", [0.0]) * (n + 1), array("q", [-1]) * (n + 1), bytearray(n + 1)
    for first in range(0, n, BLOCK_ATOMS):
        last = min(first + BLOCK_ATOMS, n)
        spans, features = candidates(text, edges, first, last)
        scores = features @ w.T
        kinds, values = scores.argmax(axis=1).tolist(), scores.max(axis=1).tolist() if spans else []
        k = 0
        for i in range(first, last):
            if i and best[i - 1] >= best[i]:
                best[i], origin[i] = best[i - 1], -1
            while k < len(spans) and spans[k][0] == i:
                j, value = spans[k][1], best[i] + values[k]
                if value > best[j]:
                    best[j], origin[j], chosen[j] = value, i, kinds[k]
                k += 1
    if n and best[n - 1] >= best[n]:
        origin[n] = -1
    found, j = [], n
    while j > 0:
        if origin[j] >= 0:
            found.append((chosen[j], edges[origin[j]], edges[j]))
            j = origin[j]
        else:
            j -= 1
    return found


Example = tuple[Lattice, set[tuple[int, int, int]]]


def _example(text: str, start: int, end: int, spans: list[Span]) -> Iterator[Example]:
    """A stretch with its entities as places in the lattice, if they fit it and it is short."""
    lat = lattice(text, start, min(end, start + 2000))
    places = {e: i for i, e in enumerate(lat.edges)}
    if len(lat.edges) < 80 and all(a in places and b in places for _, a, b in spans):
        yield lat, {(k, places[a], places[b]) for k, a, b in spans}


def _rewritten(text: str, kind: str, a: int, b: int, rng: random.Random) -> Iterator[Example]:
    """The entity as others write it: a phone number without its country, a card number with a wrong digit, a secret without its name."""
    s, before, after = text[a:b], re.split("[0-9@]", text[max(0, a - 20) : a])[-1], re.split("[0-9@]", text[b : b + 10])[0]
    if kind == "phone":
        s = re.sub(r"^\+[0-9]+[ .-]?", "", s) if rng.random() < 0.8 else s[1:]
    elif kind == "card":
        at = rng.choice([i for i, c in enumerate(s) if c.isdigit()])
        s = s[:at] + str((int(s[at]) + rng.randrange(1, 10)) % 10) + s[at + 1 :]
    elif kind == "secret":
        before = "with "
    else:
        return
    line = f"{before}{s}{after}"
    yield from _example(line, 0, len(line), [(KINDS.index(kind), len(before), len(before) + len(s))])


def _labelled(text: str, rng: random.Random) -> Iterator[Example]:
    """Stretches whose digits are all explained, with their spans as labels, and rewritten copies of them."""
    known = pattern_spans(text)
    secret = KINDS.index("secret")
    for start, end in (_widen(text, *r) for r in regions(text)):
        inside = [(k, a, b) for k, a, b in known if start <= a and b <= end]
        words = [m for m in ATOMS.finditer(text, start, min(end, start + 2000)) if len(m[0]) >= SECRET_LENGTH and not m[0].isdigit()]
        inside += [(secret, *m.span()) for m in words if _named(text, m.start())]
        rest = sum(c.isdigit() for c in text[start:end]) - sum(len(_digits(text[a:b])) for _, a, b in inside)
        # Long numbers that no pattern explains may be anything, so nothing is learnt from them.
        if rest == 0 or not inside and rest < 9:
            yield from _example(text, start, end, inside)
        for k, a, b in inside:
            yield from _rewritten(text, KINDS[k], a, b, rng)


def _plain(rng: random.Random) -> Iterator[Example]:
    """Numbers that are no personal data."""
    for form in PLAIN_NUMBERS:
        line = f"on {''.join(str(rng.randrange(10)) if c.isdigit() and i > 1 else c for i, c in enumerate(form))} and"
        yield from _example(line, 0, len(line), [])


def train(docs: DataFrame, fit_docs: int = 300, fit_chars: int = 20_000) -> np.ndarray:
    """Weights learnt from ``fit_docs`` documents that hold digits or an @, the first by a hash of their id.

    Each gives its first ``fit_chars`` characters, so that what the driver holds is bounded.
    """
    rows = docs.where(F.col("text").rlike("[0-9]{4}|@")).withColumn("_order", F.xxhash64("doc_id"))
    # Every task sends its first rows to the driver, so the last place is found on hashes before any text is sent.
    last = rows.select("_order").orderBy("_order").limit(fit_docs).agg(F.max("_order")).first()[0]
    first = rows.where(F.col("_order") <= last).orderBy("_order", "doc_id").limit(fit_docs)
    texts = [r[0] for r in first.select(F.substring("text", 1, fit_chars)).collect()]
    return learn(texts)


def learn(texts: list[str]) -> np.ndarray:
    """Weights from texts whose personal data the patterns find in part, the same on every run."""
    rng = random.Random(0)
    examples = [x for text in texts for x in _labelled(text, rng)]
    plain = [x for _ in range(1 + len(examples) // (4 * len(PLAIN_NUMBERS))) for x in _plain(rng)]
    both = examples + plain
    rng.shuffle(both)
    return fit(both)


def added_spans(text: str, base: list[Span], w: np.ndarray) -> list[Span]:
    """Entities of the random field that touch no pattern's span."""
    out = []
    taken = sorted((a, b) for _, a, b in base)
    k = 0
    for first, last in regions(text):
        start, end = _widen(text, first, last)
        if end - start < 7:
            continue
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k < len(taken) and taken[k][0] <= first and taken[k][1] >= last:
            continue
        near = k
        # From the first entity to the last, as the patterns' spans are.
        for kind, a, b in reversed(decode(text, start, end, w)):
            while near < len(taken) and taken[near][1] <= a:
                near += 1
            if near == len(taken) or taken[near][0] >= b:
                out.append((kind, a, b))
    return out


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def find_personal_data(docs: DataFrame, fit_docs: int = 300, fit_chars: int = 20_000) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans) for every row of ``docs`` (doc_id, text, ...).

    Spans are written kind:start:end in code points, end exclusive, by kind and
    start, joined by commas.  ``base_spans`` and the counts hold what the
    patterns find; ``spans`` adds entities of the random field that overlap
    none of these, secrets such as passwords and keys among them.  Whole texts are searched; null and empty ones hold nothing.
    Only the fit of the random field is bounded, to ``fit_chars`` characters
    of each of ``fit_docs`` documents.
    """
    w = train(docs, fit_docs, fit_chars)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, base, every = [], [], []
            for text in batch.column(1).to_pylist():
                found = pattern_spans(text) if text and SIGNS.search(text) else []
                more = added_spans(text, found, w) if text else []
                counts.append([sum(k == i for k, _, _ in found) for i in range(len(BASE_KINDS))])
                base.append(_written(found))
                every.append(_written(found + more))
            columns = np.array(counts, dtype=np.int64).reshape(-1, len(BASE_KINDS)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns), pa.array(base, pa.string()), pa.array(every, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in BASE_KINDS), "base_spans", "spans"],
            )

    counts = ", ".join(f"n_{k} long" for k in BASE_KINDS)
    return docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {dict(docs.dtypes)['doc_id']}, {counts}, base_spans string, spans string"
    )
