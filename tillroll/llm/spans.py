"""Positions of pattern matches in texts, from built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A match carries this many characters of what stands before it.
CONTEXT = 40
# Matches are numbered in blocks of this many, so that a text with very many of them costs near linear time.
BLOCK = 512


SPANS = "array<struct<start:int,end:int,found:string,before:string,after:string>>"


def gap_ends(gap: Column) -> Column:
    """Length and both ends of the text between two matches."""
    return F.struct(
        F.length(gap).alias("length"), F.substring(gap, 1, 1).alias("first"), F.substring(gap, -CONTEXT, CONTEXT).alias("last")
    )


def running_totals(values: Column) -> Column:
    """For each element of a non-empty integer array, the sum of the elements before it."""
    append = lambda totals, x: F.concat(totals, F.array(F.element_at(totals, -1) + x))
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(values, b * BLOCK + 1, F.lit(BLOCK)),
    )
    sums = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda total, x: total + x))
    firsts = F.aggregate(sums, F.array(F.lit(0)), append)
    numbered = F.zip_with(
        blocks,
        F.slice(firsts, F.lit(1), F.size(sums)),
        lambda block, first: F.slice(F.aggregate(block, F.array(first), append), F.lit(1), F.size(block)),
    )
    return F.flatten(numbered)


def with_matches(df: DataFrame, text: str, patterns: dict[str, tuple[str, Column | None]]) -> DataFrame:
    """Add one array of ``(start, end, found, before, after)`` per pattern: its leftmost non-overlapping matches in ``text``.

    ``patterns`` maps the new column's name to a Java pattern and a cheap
    condition without which the text cannot match (or None). Positions count
    code points from 0, the end is exclusive; ``before`` and ``after`` are the
    text next to the match, up to the neighbouring match. The text must not be null.
    """
    none = F.array().cast("array<string>")
    found = {
        f"{name}_found": F.when(F.lit(True) if gate is None else gate, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none)
        for name, (pattern, gate) in patterns.items()
    }
    df = df.withColumns(found)
    df = df.withColumns(
        {
            f"{name}_gaps": F.when(
                F.size(f"{name}_found") > 0, F.transform(F.split(F.col(text), pattern, -1), gap_ends)
            )
            for name, (pattern, _) in patterns.items()
        }
    )
    df = df.withColumns(
        {
            f"{name}_steps": F.zip_with(
                F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_found")), f"{name}_found", lambda gap, m: gap.length + F.length(m)
            )
            for name in patterns
        }
    )
    df = df.withColumns({f"{name}_before": running_totals(F.col(f"{name}_steps")) for name in patterns})
    spans = {}
    for name in patterns:
        places = F.arrays_zip(
            F.col(f"{name}_found").alias("found"),
            F.zip_with(f"{name}_before", f"{name}_steps", lambda before, step: before + step).alias("end"),
            F.slice(f"{name}_gaps", F.lit(1), F.size(f"{name}_found")).alias("left"),
            F.slice(f"{name}_gaps", F.lit(2), F.size(f"{name}_found")).alias("right"),
        )
        spans[name] = F.when(
            F.size(f"{name}_found") > 0,
            F.transform(
                places,
                lambda p: F.struct(
                    (p.end - F.length(p.found)).alias("start"), p.end.alias("end"), p.found.alias("found"), p.left.last.alias("before"), p.right.first.alias("after")
                ),
            ),
        ).otherwise(F.array().cast(SPANS))
    helpers = [f"{name}_{part}" for name in patterns for part in ("found", "gaps", "steps", "before")]
    return df.withColumns(spans).drop(*helpers)


def tagged(spans: Column, kind: str, rank: int) -> Column:
    """The spans as sortable ``(start, rank, end, kind)`` rows."""
    return F.transform(
        spans, lambda s: F.struct(s.start.alias("start"), F.lit(rank).alias("rank"), s.end.alias("end"), F.lit(kind).alias("kind"))
    )


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def with_masked(df: DataFrame, text: str, pattern: str, label: str, applies=None) -> DataFrame:
    """Replace each match of ``pattern`` in column ``text`` for which ``applies(found, before)`` holds by ``label``.

    The new text comes out of a one-row generator: the optimizer moves later
    filters and projections into plain columns, repeating the work each time.
    """
    if applies is None:
        return df.withColumn(text, F.regexp_replace(text, pattern, label))
    gaps = F.when(F.col(text).rlike(pattern), F.split(text, pattern, -1))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    df = df.withColumn("__parts", F.explode(F.array(F.struct(gaps.alias("gaps"), found.alias("found")))))
    pieces = F.zip_with(
        "__parts.gaps",
        "__parts.found",
        lambda gap, found: F.concat(
            gap,
            F.when(found.isNull(), F.lit("")).when(applies(found, F.substring(gap, -CONTEXT, CONTEXT)), F.lit(label)).otherwise(found),
        ),
    )
    new = F.when(F.col("__parts.gaps").isNotNull(), F.array_join(pieces, "")).otherwise(F.col(text))
    return df.withColumn(text, F.explode(F.array(new))).drop("__parts")
