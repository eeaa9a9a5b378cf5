"""Document fingerprints whose likeness is that of the word counts behind them.

Consistent weighted sampling: each sample picks one word of a text, with a chance in
proportion to its count, in such a way that similar texts tend to pick the same. The
share of equal samples estimates the generalised Jaccard similarity of two texts:
the sum over all words of the smaller count, divided by that of the larger one.

For each sample, a word has a pair ``r`` (gamma distributed) and ``b`` (uniform) for its
place on the scale of counts, and ``c`` (gamma distributed) to compete with the
other words. With count ``S`` it stands for the step ``t = floor(ln(S) / r + b)``, and
the word with the smallest ``ln(c) - r * (t + 1 - b)`` is picked, together with its
step. All are drawn by hashing the word, so they are the same in every text. They
come out of small tables, since a logarithm for every word and sample would take
longer than all the rest.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 48
# 12 bits of a hash name a pair (r, b), the others four quantiles of c: so many samples share a pair.
# Each sample on its own is distributed as if they did not.
TABLE_BITS = 12
SHARED = 4
# A sample is kept as this many bits of the word and step it picked.
PICK_BITS = 16
# Values are compared as whole numbers of this many to one.
STEPS = 1e9


def word_hashes(text: Column) -> Column:
    """The hashes of all words of a text, in ascending order."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))


def word_counts(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with each distinct ``word`` of a text, as a hash, and the ``times`` it occurs; word 0 where there is none."""
    hashed = texts.select(*keys, word_hashes(F.col(text)).alias("__all"))
    hashed = hashed.select(*keys, F.when(F.size("__all") > 0, F.col("__all")).otherwise(F.array(F.lit(0).cast("long"))).alias("__all"))
    each = hashed.select(*keys, "__all", F.posexplode("__all").alias("__at", "word"))
    beside = lambda step: F.get("__all", F.col("__at") + step)
    last = each.where(~beside(1).eqNullSafe(F.col("word")))
    times = F.when(~beside(-1).eqNullSafe(F.col("word")), 1).otherwise(F.col("__at") + 2 - F.array_position("__all", F.col("word")))
    return last.select(*keys, "word", times.alias("times"))


def gamma_quantile(share: float) -> float:
    """The value below which ``share`` of the gamma(2, 1) distribution lies, by Newton's method."""
    value = math.sqrt(2 * share)
    for _ in range(20):
        value += (share - 1 + (1 + value) * math.exp(-value)) / (value * math.exp(-value))
    return value


def drawing_tables() -> Column:
    """The numbers to draw from: ``r``, ``1 / r``, ``b`` and ``-r * (1 - b)`` of each pair, and the logarithms of evenly spread quantiles of ``c``."""
    drawn, count = random.Random(1), 1 << TABLE_BITS
    pairs = [(gamma_quantile(drawn.random()), drawn.random()) for _ in range(count)]
    tables = {
        "r": [r for r, _ in pairs],
        "per_r": [1 / r for r, _ in pairs],
        "b": [b for _, b in pairs],
        "first": [-r * (1 - b) for r, b in pairs],
        "ln_c": [math.log(gamma_quantile((i + 0.5) / count)) for i in range(count)],
    }
    # As text, a table is one expression to Spark and not thousands.
    return F.struct(*[F.split(F.lit(" ".join(map(repr, values))), " ").cast("array<double>").alias(name) for name, values in tables.items()])


def sample(number: int) -> Column:
    """The pick of one sample among the rows of a text, below its value; the smallest is the text's."""
    bits = F.xxhash64(F.col("word").bitwiseXOR(F.lit(number // SHARED)))
    draw = lambda name, place: F.get(name, F.shiftrightunsigned(bits, place * TABLE_BITS).bitwiseAND(F.lit((1 << TABLE_BITS) - 1)).cast("int"))
    step = F.floor(F.col("__size") * draw("per_r", 0) + draw("b", 0))
    value = draw("ln_c", 1 + number % SHARED) + (draw("first", 0) - draw("r", 0) * step)
    low = F.lit((1 << PICK_BITS) - 1)
    pick = (F.col("word").bitwiseAND(low) + step * 40503).bitwiseAND(low)
    return F.min(F.shiftleft((value * STEPS).cast("long"), PICK_BITS).bitwiseOR(pick))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and the array ``samples`` for each distinct value of the columns ``keys``.

    Rows with equal ``keys`` must have equal texts; repeated ones give one row. Null
    texts and those without words are alike, and unlike all others. A text is reduced
    to its samples before anything is shuffled, whatever its length.
    """
    names = [f"__key{i}" for i in range(len(keys))]
    # An exploded column is kept once in the plan, a constant at each of its many uses.
    named = texts.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.col(text).alias("__text"), F.explode(F.array(drawing_tables())).alias("__tables"))
    counts = word_counts(named, [*names, "__tables"], "__text")
    counts = counts.select(*names, "word", F.log("times").alias("__size"), "__tables.*")
    picked = counts.groupBy(*names).agg(*[sample(i).alias(f"__s{i}") for i in range(samples)])
    picks = F.array(*[F.col(f"__s{i}").bitwiseAND(F.lit((1 << PICK_BITS) - 1)).cast("int") for i in range(samples)])
    return picked.select(*[F.col(n).alias(k) for n, k in zip(names, keys)], picks.alias("samples"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples, from 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def as_text(samples: Column) -> Column:
    """The samples as one string, four hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), PICK_BITS // 4, "0")), ""))
