"""Personal data in texts: strict forms, and spans chosen by a semi-Markov CRF.

The strict forms of e-mail addresses, IP addresses, card and phone numbers are
always reported.  Beside them a semi-Markov conditional random field reads the
stretches of a text that hold digits or "@".  It scores whole candidate spans
(their checksum, shape, number of digits, and the cue word before them) and
picks boundaries and kinds jointly by dynamic programming over spans of a
bounded number of tokens.  So it also finds loosely written data, such as a
phone number without a country code.

The field is trained by maximum likelihood on lines that a seeded generator
writes from number formats and cue words; no document is used.
"""

import random
import re
from collections import deque
from collections.abc import Callable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from safeplay.llm.spans import Span, span_column, without_overlaps

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 15

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a digit string passes the checksum of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(s: str) -> str:
    return re.sub("[^0-9]", "", s)


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict forms, by kind in the order of :data:`KINDS`, then start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        # Each address is read from its "@", so that long runs of letters cost nothing.
        left = at
        while left > end and (text[left - 1] in "._%+-" or (text[left - 1].isascii() and text[left - 1].isalnum())):
            left -= 1
        if left < at and (m := _DOMAIN.match(text, at)):
            found.append(("email", left, m.end()))
            end = m.end()
        else:
            end = max(end, at + 1)
        at = text.find("@", max(end, at + 1))
    if re.search("[0-9]", text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text)
                  if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


# A stretch for the field: neighbouring pieces that hold a digit or "@".
_STRETCH = re.compile(r"(?<!\S)[^\s@0-9]*+[@0-9]\S*(?:\x20[^\s@0-9]{0,3}[@0-9]\S*)*")
_TOKEN = re.compile(r"[A-Za-z]+|[0-9]+|[^A-Za-z0-9\s]")
_MARKS = "-.() +@/:"
_ADDRESS = re.compile(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+")
_FOUR_BYTES = re.compile(r"(?:(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.(?!\Z)|\Z)){4}")
_DOUBLED = {str(d): d * 2 - 9 * (d > 4) for d in range(10)}
_CUES = {"email": ("mail", "contact", "write"), "ip": ("ip", "host", "server"),
         "card": ("card", "visa", "paid"), "phone": ("phone", "call", "tel", "fax")}


class Traits(NamedTuple):
    """What the field sees of a candidate span."""

    digits: int  # at most 20
    marks: str  # the first six
    luhn: bool
    letters: bool
    address: bool
    four_bytes: bool
    starts: bool
    ends: bool
    cued: tuple[bool, ...]  # for each kind, whether a cue word stands before the stretch

    def features(self, kind: str) -> list[str]:
        """Whole-span features of an entity of ``kind``."""
        out = ["bias", f"digits {self.digits}", f"marks {self.marks}", f"cue {self.cued[KINDS.index(kind)]}"]
        out += ["luhn"] * self.luhn + ["letters"] * self.letters + ["address"] * self.address
        out += [f"ends {self.ends}", f"starts {self.starts}"] + ["four bytes"] * self.four_bytes
        return [f"{kind} {f}" for f in out]


def spans_by_end(stretch: str, cue: str) -> Iterator[tuple[int, list[tuple[int, int, Traits]]]]:
    """For each token of a stretch its end, and the candidate spans that end there, latest start first,
    as (number of the first token, start, traits).  None begins or ends inside a word or number.

    Running totals give the traits of a span by subtraction, so only the starts of the last
    :data:`MAX_TOKENS` tokens are held, however long the stretch."""
    cued = tuple(any(c in cue for c in _CUES[kind]) for kind in KINDS)
    marks = re.sub("[^-.() +@/:]+", "", stretch)
    starts, last_end = deque(), 0
    digits = letters = ats = n_marks = 0
    checksums = [0, 0]  # of all digits so far, those at even or at odd places doubled
    for n, m in enumerate(_TOKEN.finditer(stretch)):
        (start, end), first = m.span(), stretch[m.start()]
        n_marks += start - last_end  # a single space, or nothing
        if not (start and first.isalnum() and stretch[start - 1].isalnum()):
            starts.appendleft((n, start, first.isalnum() or first in "+(", digits, letters, ats, n_marks, *checksums))
        if starts and starts[-1][0] <= n - MAX_TOKENS:
            starts.pop()
        if "0" <= first <= "9":
            near, far = m[0][::2], m[0][1::2]
            checksums[digits % 2] += sum(map(_DOUBLED.get, near)) + sum(map(int, far))
            checksums[1 - digits % 2] += sum(map(int, near)) + sum(map(_DOUBLED.get, far))
            digits += end - start
        elif first.isascii() and first.isalpha():
            letters += 1
        else:
            n_marks += first in _MARKS
            ats += first == "@"
        last_end, found, ends = end, [], stretch[end - 1].isalnum()
        if not (ends and stretch[end:end + 1].isalnum()):
            even = digits % 2
            for i, begin, opens, digits_0, letters_0, ats_0, marks_0, *checksums_0 in starts:
                count, has_at = digits - digits_0, ats > ats_0
                if count >= 4 or has_at and "@" in stretch[begin + 1:end - 1]:
                    seen = marks[marks_0:min(n_marks, marks_0 + 6)]
                    found.append((i, begin, Traits(
                        min(count, 20), seen, count > 12 and (checksums[even] - checksums_0[even]) % 10 == 0, letters > letters_0,
                        has_at and bool(_ADDRESS.fullmatch(stretch, begin, end)),
                        seen == "..." and bool(_FOUR_BYTES.fullmatch(stretch[begin:end])), opens, ends, cued)))
        yield end, found


def entities(stretch: str, cue: str, value: Callable[[Traits], tuple[float, str]]) -> list[Span]:
    """The likeliest division of a stretch into entities and single outside tokens, as the entities in order.

    ``value`` gives the score of a span's best kind, and that kind.  A division is kept as a chain of its
    entities, and only for the last :data:`MAX_TOKENS` tokens."""
    reached = deque([(0.0, None)], maxlen=MAX_TOKENS)
    for n, (end, spans) in enumerate(spans_by_end(stretch, cue), 1):
        top = reached[-1]
        for i, start, traits in spans:
            score, kind = value(traits)
            if score > 0 and reached[i - n][0] + score > top[0]:
                top = reached[i - n][0] + score, (reached[i - n][1], (kind, start, end))
        reached.append(top)
    found, chain = [], reached[-1][1]
    while chain:
        chain, entity = chain
        found.append(entity)
    return found[::-1]


class Segments:
    """All candidate spans of a short stretch with their features, to learn from."""

    def __init__(self, stretch: str, cue: str):
        self.n_tokens = len(_TOKEN.findall(stretch))
        self.spans = [(i, j, kind, traits.features(kind))  # (first token, token after the last, kind, features)
                      for j, (_, spans) in enumerate(spans_by_end(stretch, cue), 1) for i, _, traits in spans for kind in KINDS]

    def expected(self, weights: dict[str, float]) -> list[float]:
        """The probability of each candidate span, by the forward and backward sums."""
        n = self.n_tokens
        scores = [sum(weights.get(f, 0.0) for f in features) for *_, features in self.spans]
        ahead, behind = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
        ahead[0] = behind[n] = 0.0
        ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for (i, j, *_), s in zip(self.spans, scores):
            ending[j].append((i, s))
            starting[i].append((j, s))
        for j in range(1, n + 1):
            ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[i] + s for i, s in ending[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = np.logaddexp.reduce([behind[i + 1], *(behind[j] + s for j, s in starting[i])])
        return [float(np.exp(ahead[i] + s + behind[j] - ahead[n])) for (i, j, *_), s in zip(self.spans, scores)]


def _made_up_line(rng: random.Random) -> tuple[str, str, "str | None"]:
    """An invented stretch with the entity at its start, the cue before it, and its kind."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    kind = rng.choice([*KINDS, None])
    cue = rng.choice(_CUES[kind] if kind and rng.random() < 0.6 else ["the", "of", "and"])
    if kind == "email":
        s = f"{rng.choice(['ann', 'bo', 'cy.dee'])}{digits(2)}@{rng.choice(['mail', 'post'])}.{rng.choice(['example', 'test'])}"
    elif kind == "ip":
        s = ".".join(str(rng.randrange(256)) for _ in range(4))
    elif kind == "card":
        s = digits(15)
        s = next(s + d for d in "0123456789" if passes_luhn(s + d))
        s = rng.choice(["", " ", "-"]).join(s[k:k + 4] for k in range(0, 16, 4))
    elif kind == "phone":
        s = rng.choice([f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                        f"{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(6)}"])
    else:
        s = rng.choice([digits(rng.randint(4, 20)), f"{digits(4)}-{digits(2)}-{digits(2)}", f"{digits(1)}.{digits(4)}",
                        f"{digits(3)}/{digits(5)}", f"v{digits(1)}.{digits(2)}.{digits(3)}", f"a{digits(5)}b{digits(3)}",
                        f"10.{digits(1)}.{digits(2)}.{rng.randint(256, 999)}", "".join(rng.choices("0123456789abcdef", k=40)), f"{digits(14)}e{digits(3)}"])
        kind = "card" if s.isdigit() and len(s) > 15 and passes_luhn(s) else None
    return s, cue, kind


@cache
def trained_weights(lines: int = 240, rounds: int = 12, seed: int = 5) -> dict[str, float]:
    """Feature weights that maximise the likelihood of the made-up lines."""
    rng, data = random.Random(seed), []
    for _ in range(lines):
        s, cue, kind = _made_up_line(rng)
        tail = rng.choice(["", ".", ",", "!!", "###"])
        segments = Segments(s + tail, cue)
        n = len(_TOKEN.findall(s))
        data.append((segments, [float(kind == k and (i, j) == (0, n)) for i, j, k, _ in segments.spans]))
    weights: dict[str, float] = {}
    for step in range(rounds):
        for segments, truth in data:
            for (*_, features), is_so, p in zip(segments.spans, truth, segments.expected(weights)):
                if abs(is_so - p) > 1e-3:
                    for f in features:
                        weights[f] = weights.get(f, 0.0) * 0.9999 + 0.3 / (1 + step / 4) * (is_so - p)
    return weights


def finder(weights: dict[str, float]) -> Callable[[str], list[Span]]:
    """A function that finds the personal data of a text: the strict forms, then what the field adds."""

    known: dict[Traits, tuple[float, str]] = {}

    def value(traits: Traits) -> tuple[float, str]:
        if traits not in known:
            if len(known) >= 20_000:
                known.clear()
            known[traits] = max((sum(weights.get(f, 0.0) for f in traits.features(kind)), kind) for kind in KINDS)
        return known[traits]

    def find(text: str) -> list[Span]:
        strict, more = strict_spans(text), []
        for m in _STRETCH.finditer(text):
            cue = text[max(0, m.start() - 12):m.start()].lower()
            more += [(f"likely-{kind}", m.start() + start, m.start() + end) for kind, start, end in entities(m[0], cue, value)]
        return strict + without_overlaps(more, strict)

    return find


def personal_data(text: "Column | str") -> Column:
    """Personal data of a text column as spans; null and empty texts have none.

    Spans that only the field finds are of kinds such as "likely-phone" and
    never overlap a strict form.
    """
    return span_column(finder(trained_weights()), text)


def redacted(text: "Column | str", spans: "Column | str") -> Column:
    """``text`` with each span replaced by its kind in angle brackets.

    Overlapping spans are replaced as one, by the kind of the first; of those that start together the longest counts.
    """
    text = F.col(text) if isinstance(text, str) else text
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], (-s["end"]).alias("minus_end"), s["kind"])))
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))
    step = lambda a, s: F.when(s["start"] < a["at"], F.struct(a["done"], F.greatest(a["at"], -s["minus_end"]).alias("at"))).otherwise(
        F.struct(F.concat(a["done"], F.substr(text, (a["at"] + 1).cast("int"), (s["start"] - a["at"]).cast("int")),
                          F.lit("<"), s["kind"], F.lit(">")).alias("done"), (-s["minus_end"]).alias("at")))
    return F.when(F.size(spans) <= 0, text).otherwise(F.aggregate(
        ordered, start, step, lambda a: F.concat(a["done"], F.substr(text, (a["at"] + 1).cast("int")))))
