"""Made-up lines with personal data and their labelled spans, to train and test the tagger.

The data come in more ways of writing than plain patterns cover, between words
of invented languages and numbers that look alike: dates, prices, versions,
order numbers, handles.
"""

from __future__ import annotations

import random

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]  # kind, start, end

_SYLLABLES = "ba de li mo nu ra se ti vo an er in on ur sch ö é ñ à str ing".split()


def _word(rng: random.Random, longest: int = 4) -> str:
    return "".join(rng.choice(_SYLLABLES) for _ in range(rng.randint(1, longest)))


def _digits(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("0123456789") for _ in range(n))


def _email(rng: random.Random) -> str:
    user = rng.choice(["", ".", "_", "-"]).join([_word(rng, 2), rng.choice([_word(rng, 2), _digits(rng, rng.randint(1, 4))])])
    host = ".".join([_word(rng, 3) + rng.choice(["", "", _digits(rng, 1)]), *([_word(rng, 2)] if rng.random() < 0.3 else []),
                     rng.choice(["com", "org", "net", "de", "fr", "es", "info"])])
    return f"{user}{rng.choice(['@', '@', '@', ' @ ', '[@]', '(@)'])}{host}"


def _ip(rng: random.Random) -> str:
    return rng.choice([".", ".", "[.]", "(.)", " . "]).join(str(rng.randint(0, 255)) for _ in range(4))


def _card(rng: random.Random) -> str:
    number = _digits(rng, rng.choice([13, 15, 16, 16, 16, 19]))
    gap = rng.choice(["", "", " ", "-", ".", "/", " - "])
    return gap.join(number[i : i + 4] for i in range(0, len(number), 4))


def _phone(rng: random.Random) -> str:
    a, b, c = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
    country = rng.choice(["", "", "+1 ", "+49 ", "0033 ", "00 34 "])
    return country + rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"{a} {b} {c}", f"0{a}/{b}{c}", f"{a} {b}-{c}"])


def _other(rng: random.Random) -> str:
    """What looks like personal data and is none."""
    day, month, year = rng.randint(1, 28), rng.randint(1, 12), rng.randint(1900, 2030)
    return rng.choice([
        f"{year}-{month:02}-{day:02}", f"{day}.{month}.{year}", f"{day}/{month}/{year}", f"{rng.randint(0, 23)}:{rng.randint(0, 59):02}",
        f"{rng.randint(1, 999)},{_digits(rng, 3)}.{_digits(rng, 2)}", f"{rng.randint(0, 9)}.{rng.randint(0, 99)}.{rng.randint(0, 9)}",
        _digits(rng, rng.randint(1, 11)), f"{year}-{year + rng.randint(1, 9)}", f"{rng.randint(1, 99)}%", f"@{_word(rng)}",
        f"{_word(rng)}@", "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([8, 16, 32, 40]))),
        f"{rng.randint(1, 40)}x{rng.randint(1, 40)}", f"#{_digits(rng, 5)}", f"{_word(rng)}{_digits(rng, 2)}", f"[{rng.randint(1, 99)}]",
        " ".join(str(rng.randint(1, 99)) for _ in range(rng.randint(2, 6))), f"A-{_digits(rng, 4)}-{_word(rng).upper()}"])


_MAKERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone}


def labelled_lines(n: int, length: int, seed: int = 1) -> list[tuple[str, list[Span]]]:
    """Lines of up to ``length`` characters with their spans; the ends may cut anything but a span."""
    rng = random.Random(seed)
    lines = []
    while len(lines) < n:
        text, spans = "", []
        while len(text) < length:
            chance = rng.random()
            if chance < 0.12:
                kind = rng.choice(KINDS)
                part = _MAKERS[kind](rng)
                spans.append((kind, len(text), len(text) + len(part)))
            else:
                part = _other(rng) if chance < 0.22 else _word(rng).capitalize() if chance < 0.35 else _word(rng)
            text += part + rng.choice([" "] * 12 + [", ", ". ", "\n", " | ", "; ", ": ", ' "', "%%% ", ".\n"])
        cut = rng.randint(0, length // 2)
        if not any(start < cut < end or start < length < end for _, start, end in spans):
            lines.append((text[cut:length], [(kind, a - cut, b - cut) for kind, a, b in spans if a >= cut and b <= length]))
    return lines
