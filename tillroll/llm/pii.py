"""Personal data in documents, found and judged with column functions only.

Mail addresses, network addresses, payment cards and international phone
numbers are sure finds. National phone numbers, identity numbers and spelled-out
mail addresses look like many harmless things, so several weak labelers vote on
every span: its format, word lists around it, and its direct neighbours. How far
each labeler can be trusted is estimated from their agreement over the whole
corpus, and the resulting soft labels train the classifier that decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.spans import tagged, with_masked, with_matches, written

# A run of address characters is tried from its start (or where the last match ended), never from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Two to five groups with at least seven digits, but no date that begins with its year.
NUMBER = (
    r"(?<![0-9A-Za-z+.-])(?!(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9]))(?=(?:[\x20().-]{0,2}[0-9]){7})"
    r"\(?[0-9]{2,5}\)?(?:[\x20.-][0-9]{2,8}){1,4}(?![0-9A-Za-z-]|[\x20.][0-9])"
)
SPELLED = r"\b[A-Za-z0-9_-]{1,64}(?:\.[A-Za-z0-9_-]{1,64}){0,4}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{1,64}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{1,64}){1,4}"
KINDS = ("email", "ip", "card", "phone")

PERSONAL_WORDS = r"(?i)\b(phone|tel|telephone|mobile|cell|fax|call|contact|mail|e-mail|ssn|passport|telefon|handy|kontakt|téléphone|teléfono|correo|móvil)\b"
OTHER_WORDS = r"(?i)\b(order|invoice|version|page|isbn|issn|figure|table|item|model|part|bestellung|rechnung|seite|commande|facture|pedido|factura)\b"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def valid_ip(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))


def valid_card(found: Column) -> Column:
    """16 to 19 digits with a right check digit (every second digit from the end doubled, digits summed)."""
    values = F.transform(F.split(F.reverse(F.substring(digits(found), 1, 20)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.when(d > 4, 2 * d - 9).otherwise(2 * d)))
    return F.length(digits(found)).between(16, 19) & (F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0)


def valid_phone(found: Column) -> Column:
    return F.length(digits(found)).between(8, 15)


VALID = {"email": None, "ip": valid_ip, "card": valid_card, "phone": valid_phone}
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
GATES = {"email": "@", "ip": ".", "card": None, "phone": "+"}


def votes(found: Column, before: Column, after: Column) -> Column:
    """One character per labeler: ``+`` personal, ``-`` not, ``0`` no opinion."""
    national = found.rlike(r"^0[1-9]([ .-]?[0-9]{2}){4}$|^\(?0[1-9][0-9]{1,3}\)?[ .-][0-9]{6,8}$")
    good_format = national | found.rlike(r"^\+|@|[\[(]at[\])]|^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+$")
    return F.concat(
        F.when(good_format, "+").otherwise("0"),
        F.when(before.rlike(PERSONAL_WORDS), "+").when(before.rlike(OTHER_WORDS), "-").otherwise("0"),
        F.when(before.rlike(r"[#$€£%/=_]\s?$") | after.rlike("[%€$/=_]"), "-").otherwise("+"),
        F.when(found.rlike("[A-Za-z]") | F.length(digits(found)).between(9, 19), "+").otherwise("-"),
    )


def traits(found: Column, before: Column) -> Column:
    """The span classifier's features, one character each: length, separator, opening, word before."""
    size = F.length(digits(found))
    return F.concat(
        F.when(size < 8, "a").when(size < 10, "b").when(size < 12, "c").when(size < 16, "d").otherwise("e"),
        F.when(found.contains("-"), "-").when(found.contains("."), ".").when(found.contains(" "), "s").otherwise("n"),
        F.when(found.startswith("("), "(").when(found.startswith("+"), "+").when(found.rlike("^[0-9]"), "9").otherwise("a"),
        F.when(before.rlike(PERSONAL_WORDS), "p").when(before.rlike(OTHER_WORDS), "o").when(before.rlike(r"\w"), "w").otherwise("n"),
    )


@dataclass
class SpanClassifier:
    """Log-odds that a span is personal: a base value plus one term per trait."""

    base: float = -1.0
    terms: list[dict[str, float]] = field(default_factory=lambda: [{}, {}, {}, {}])

    def accepts(self, found: Column, before: Column) -> Column:
        seen, total = traits(found, before), F.lit(self.base)
        for i, term in enumerate(self.terms):
            for value, weight in sorted(term.items()):
                total = total + F.when(F.substring(seen, i + 1, 1) == value, F.lit(weight)).otherwise(0.0)
        return total > 0


def estimate_labels(counts: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """Probability that a span with these votes is personal, by expectation-maximisation over vote patterns.

    Each labeler has its own vote frequencies for personal and for other spans;
    they are re-estimated from the current labels until these settle. The first
    labels are the vote balance, which also fixes which class is which.
    """
    labels = {v: min(0.9, max(0.1, 0.5 + 0.2 * (v.count("+") - 2 * v.count("-") - 1))) for v in counts}
    total = sum(counts.values())
    for _ in range(rounds):
        share = sum(counts[v] * labels[v] for v in counts) / total if total else 0.5
        scores = {v: math.log((share + 1e-6) / (1 - share + 1e-6)) for v in counts}
        for i in range(max(map(len, counts), default=0)):
            for value in "+-0":
                like = [v for v in counts if v[i] == value]
                personal = sum(counts[v] * labels[v] for v in like)
                other = sum(counts[v] * (1 - labels[v]) for v in like)
                weight = math.log((personal + 1) / (share * total + 3)) - math.log((other + 1) / ((1 - share) * total + 3))
                for v in like:
                    scores[v] += weight
        labels = {v: 1 / (1 + math.exp(-max(-30.0, min(30.0, s)))) for v, s in scores.items()}
    return labels


def matched(docs: DataFrame) -> DataFrame:
    """Every column of ``docs`` is replaced by ``doc_id``, ``text`` and one array of spans per kind, doubtful ones in ``doubtful``."""
    text = F.col("text")
    gates = {kind: None if sign is None else text.contains(sign) for kind, sign in GATES.items()}
    found = with_matches(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
        "text",
        {kind: (PATTERNS[kind], gates[kind]) for kind in KINDS}
        | {"number": (NUMBER, None), "spelled": (SPELLED, text.rlike(r"[\[(]at[\])]"))},
    )
    for kind in ("ip", "card", "phone"):
        found = found.withColumn(kind, F.filter(kind, lambda s: VALID[kind](s.found)))
    sure = F.concat(*KINDS)
    free = lambda s: ~F.exists(sure, lambda b: (b.start < s.end) & (s.start < b.end))
    return found.withColumn("doubtful", F.when(F.size("number") + F.size("spelled") > 0, F.filter(F.concat("number", "spelled"), free)).otherwise(F.col("number")))


def train_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the span classifier on all spans of ``docs``.

    Only counts per combination of votes and traits reach the driver: at most
    3^4 times 5 * 4 * 4 * 4 rows however many documents there are.
    """
    spans = matched(docs).select(F.explode(F.concat(*KINDS, "doubtful")).alias("s"))
    seen = spans.groupBy(votes(F.col("s.found"), F.col("s.before"), F.col("s.after")).alias("votes"), traits(F.col("s.found"), F.col("s.before")).alias("traits"))
    rows = [(r.votes, r.traits, r["count"]) for r in seen.count().collect()]
    patterns: dict[str, int] = {}
    for vote, _, n in rows:
        patterns[vote] = patterns.get(vote, 0) + n
    labels = estimate_labels(patterns)
    if not rows:
        return SpanClassifier()
    personal = sum(n * labels[v] for v, _, n in rows)
    other = sum(n * (1 - labels[v]) for v, _, n in rows)
    model = SpanClassifier(math.log((personal + 1) / (other + 1)))
    for i, term in enumerate(model.terms):
        for value in {t[i] for _, t, _ in rows}:
            p = sum(n * labels[v] for v, t, n in rows if t[i] == value)
            q = sum(n * (1 - labels[v]) for v, t, n in rows if t[i] == value)
            term[value] = math.log((p + 1) / (personal + 5)) - math.log((q + 1) / (other + 5))
    return model


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every text, one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and the arrays ``email``, ``ip``, ``card``, ``phone`` and
    ``contact`` (doubtful spans that the trained classifier accepts), each of
    ``(start, rank, end, kind)`` in code points. A null text has no spans.
    """
    model = train_classifier(docs)
    found = matched(docs)
    contact = F.filter("doubtful", lambda s: model.accepts(s.found, s.before))
    return found.select("doc_id", *[tagged(F.col(kind), kind, i).alias(kind) for i, kind in enumerate(KINDS)], tagged(contact, "contact", 4).alias("contact"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by a label such as ``<EMAIL>``; all else, null texts included, stays."""
    model = train_classifier(docs)
    for kind in ("email", "card", "phone", "ip"):
        rule = VALID[kind]
        docs = with_masked(docs, "text", PATTERNS[kind], f"<{kind.upper()}>", rule and (lambda found, before, rule=rule: rule(found)))
    for pattern in (SPELLED, NUMBER):
        docs = with_masked(docs, "text", pattern, "<CONTACT>", model.accepts)
    return docs


def personal_data_digest(found: DataFrame) -> DataFrame:
    """Counts per sure kind, the digest of the sure spans, and all spans as text, kind by kind."""
    spans = {kind: F.array_sort(kind) for kind in (*KINDS, "contact")}
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(F.concat(*[spans[kind] for kind in KINDS])).cast("binary"), 256).alias("base_sha256"),
        written(F.concat(*spans.values())).alias("spans"),
        F.size("contact").cast("long").alias("n_contact"),
    )
