"""Credentials in documents.

Some credentials show themselves: an assignment to a password-like name, a
cloud access id, a long hexadecimal string. Others are only plausible, such as a
login name, an opaque string or a service address. A plausible
part is reported only where the part that completes it stands close by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import saved
from tillroll.llm.spans import tagged, with_matches, written

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_ID = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
LOGIN = r"""(?i:\b(?:user(?:name)?|login|account|client_?id|key_?id))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._+-]{3,}"""
OPAQUE = r"(?<![A-Za-z0-9+/_-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{20,}+={0,2}+(?![A-Za-z0-9+/=_-])"
ENDPOINT = r"""\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\x00-\x20"'<>]+"""

# Parts belong together when they start within this many characters of each other.
SCOPE = 200


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Credential spans of every text, one row per row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    Returns ``doc_id`` and the arrays ``assign``, ``access``, ``hex`` (sure
    finds) and ``linked`` (``login``, ``opaque`` and ``endpoint`` parts next to
    their complement), each of ``(start, rank, end, kind)`` in code points. A
    null text has no spans; repeated rows and ids keep one result each.

    Identifiers (access ids, logins) and endpoints complete a secret, a secret
    completes them. The parts are joined within a row on scope-wide buckets and
    their neighbours; spans of a kind never overlap, so a bucket stays small.
    An opaque string inside a login or an address does not complete it.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assigns = F.col("text").contains("=") | F.col("text").contains(":")
    spans = with_matches(
        texts,
        "text",
        {
            "assign": (ASSIGNMENT, assigns),
            "access": (ACCESS_ID, F.col("text").contains("AKIA")),
            "hex": (HEX, None),
            "login": (LOGIN, assigns),
            "opaque": (OPAQUE, None),
            "endpoint": (ENDPOINT, F.col("text").contains("://")),
        },
    )
    spans = saved(
        spans.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            tagged(F.filter("assign", lambda s: F.length(F.regexp_extract(s.found, ASSIGNMENT, 2)) >= 6), "assign", 0).alias("assign"),
            tagged(F.filter("access", lambda s: F.length(s.found) >= 20), "access", 1).alias("access"),
            tagged(F.col("hex"), "hex", 2).alias("hex"),
            F.concat(
                tagged(F.col("login"), "login", 3), tagged(F.col("opaque"), "opaque", 4), tagged(F.col("endpoint"), "endpoint", 5)
            ).alias("weak"),
        )
    )
    secret = F.col("part.kind").isin("assign", "hex", "opaque")
    parts = (
        spans.filter(F.size("weak") > 0)
        .select("row", F.explode(F.concat("assign", "access", "hex", "weak")).alias("part"))
        .select("row", "part", secret.alias("is_secret"), F.floor(F.col("part.start") / scope).alias("bucket"))
    )
    weak = parts.filter(F.col("part.rank") >= 3).select("*", F.explode(F.array(*[F.col("bucket") + i for i in (-1, 0, 1)])).alias("near"))
    other = parts.select(F.col("row").alias("o_row"), F.col("part").alias("o_part"), F.col("is_secret").alias("o_secret"), F.col("bucket").alias("o_bucket"))
    apart = (F.col("part.end") <= F.col("o_part.start")) | (F.col("o_part.end") <= F.col("part.start"))
    linked = (
        weak.join(
            other,
            (F.col("row") == F.col("o_row"))
            & (F.col("near") == F.col("o_bucket"))
            & (F.col("is_secret") != F.col("o_secret"))
            & (F.abs(F.col("part.start") - F.col("o_part.start")) <= scope)
            & (apart | ((F.col("part.kind") != "opaque") & (F.col("o_part.kind") != "opaque"))),
            "left_semi",
        )
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("part")).alias("linked"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return spans.join(linked, "row", "left").select("doc_id", "assign", "access", "hex", F.coalesce("linked", none).alias("linked"))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts per sure kind, the digest of the sure spans, and all spans as text, ordered by position."""
    sure: Column = F.array_sort(F.concat("assign", "access", "hex"))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(written(sure).cast("binary"), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("assign", "access", "hex", "linked"))).alias("spans"),
        F.size("linked").cast("long").alias("n_linked"),
    )
