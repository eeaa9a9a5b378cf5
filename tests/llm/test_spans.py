"""Spans of credentials and personal data against plain patterns, on random made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tillroll.llm import pii, secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)


def luhn(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def found(pattern, text, keep) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text) if keep(m)]


def digits(match) -> str:
    return re.sub("[^0-9]", "", match[0])


def plain_secrets(text: str) -> dict[str, list]:
    return {
        "assign": found(ASSIGN, text, lambda m: len(m[2]) >= 6),
        "access": found("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20),
        "hex": found("[0-9a-f]+", text, lambda m: len(m[0]) >= 24),
    }


def plain_personal(text: str) -> dict[str, list]:
    return {
        "email": found(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True),
        "ip": found(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": found(r"[0-9]([\x20-]?[0-9])+", text, lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": found(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 8 <= len(digits(m)) <= 15),
    }


def sha(spans: list[str]) -> str:
    return hashlib.sha256(",".join(spans).encode()).hexdigest()


def random_texts(pieces: list[str]) -> list[str | None]:
    rng = random.Random(5)
    made = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(1200)]
    return [*made, None, "", made[0], "é😀 " * 3000 + made[1]]


# Made-up parts of credentials and of personal data, whole and broken.
SECRETS = ["password", "Passwd", "api_key", "APIKEY", "token", "secret", "'", '"', ":", "=", " ", "  ", "\n", "abcde", "x9", "AKIA", "ABCDEFGHIJKLMNOP", "QR", "0123456789ab", "cdef", "é", "😀", "/+", ".", "ſecret", "toKen"]
PERSONAL = ["ann", "@", "ex-ample", ".", ".org", "%", " ", "-", "  ", "\n", "1", "25", "256", "192.168.0.1", "4111 1111 1111 1111", "4111", "1111", "+", "+49", "(0)", "30", "555-01", "٣", "é", "😀", "0", "7"]


@pytest.mark.parametrize("kind", ["secrets", "personal data"])
def test_base_spans_equal_plain_patterns(spark, kind):
    texts = random_texts(SECRETS if kind == "secrets" else PERSONAL)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    if kind == "secrets":
        rows, plain = secrets.secret_digest(secrets.find_secrets(docs)).collect(), plain_secrets
    else:
        rows, plain = pii.personal_data_digest(pii.find_personal_data(docs)).collect(), plain_personal
    assert len(rows) == len(texts)
    total = 0
    for r in rows:
        spans = plain(texts[r.doc_id] or "")
        listed = [(name, *span) for name, places in spans.items() for span in places]
        if kind == "secrets":
            listed.sort(key=lambda span: span[1])
        assert {name: r[f"n_{name}"] for name in spans} == {name: len(places) for name, places in spans.items()}, texts[r.doc_id]
        named = [f"{name}:{start}:{end}" for name, start, end in listed]
        assert r.base_sha256 == sha(named)
        assert set(named) <= set(r.spans.split(",")) or not named
        total += len(named)
    assert total > 300
