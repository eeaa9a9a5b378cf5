"""An n-gram language model with Katz backoff, trained and evaluated on shards of documents.

Counts of seen sequences are discounted by Good-Turing estimates. What the
discounts free goes to the words not seen after a context, shared out by the
next shorter context; the backoff weight is the exact quotient of both
remainders, so the probabilities after any context add up to one.

Texts are cut into shards of about 1.5 million tokens. For each length of context, a
shard sends every distinct sequence once, with its local count, to the bucket of the
sequence's context. The bucket adds the counts up and answers every shard in the
order it asked, so one exchange tells both the counts and what is known of their contexts.
What follows a context that a single shard holds is counted there and not sent.
A very common sequence costs one entry per shard, a very common context is split by
the word that follows, and tokens never travel one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import saved, word_hashes

ORDER = 3
# Counts above this are reliable and not discounted.
RELIABLE = 5
# A shard is closed at this many tokens; a bucket gets the sequences of about this many bytes of text.
SHARD_TOKENS = 1_500_000
BUCKET_BYTES = 16_000_000
# A context seen more often is split into parts, one for each time it reaches this number.
PART_TOKENS = 500_000
# Probabilities travel as multiples of this, which add up exactly in any order.
GRAIN = 2.0**-36
# Documents cut into words at a time.
ROWS = 500
END = word_hashes([b" end"])
START = word_hashes([b" start"])[0]
SENT = "bucket int, shard long, block array<binary>, counts array<long>"
ANSWERS = "bucket int, shard long, block array<binary>, n binary, sums binary, counts array<long>"


@dataclass
class BackoffModel:
    """``tables[i]`` holds the sequences with ``i`` context words in blocks by bucket, as shards send them.

    ``discounts[i][n]`` is the factor on the count ``n`` of a sequence with ``i`` context words.
    """

    order: int
    buckets: int
    tokens: int = 0
    vocabulary: int = 0
    discounts: dict[int, list[float]] = field(default_factory=dict)
    tables: dict[int, DataFrame] = field(default_factory=dict)

    def without_tables(self) -> BackoffModel:
        """What tasks need of the model."""
        return BackoffModel(self.order, self.buckets, self.tokens, self.vocabulary, dict(self.discounts))


def packed(values: np.ndarray) -> bytes:
    """Numbers stored byte place by byte place, which makes runs of equal high bytes."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(27))


@dataclass
class Sequences:
    """The distinct sequences of a shard with one length of context, in the order of their contexts' keys.

    ``keys`` are of parts of contexts, ``of`` and ``words`` give the part and the last word
    of each sequence, ``place`` the sequence of each token. The parts of context ``c`` are
    ``parts[starts[c]:starts[c + 1]]``; ``context`` gives the context of each token.
    No other shard holds the parts where ``alone``; those where ``split`` have others of the same context.
    """

    keys: np.ndarray
    of: np.ndarray
    words: np.ndarray
    place: np.ndarray
    parts: np.ndarray
    starts: np.ndarray
    context: np.ndarray
    alone: np.ndarray
    split: np.ndarray


class Shard:
    """The tokens of some documents; ``sizes`` and ``learned`` are per document."""

    def __init__(self, sizes: bytes, learned: bytes, vocabulary: bytes, tokens: bytes):
        self.sizes, learn = unpacked(sizes, np.int64), unpacked(learned, np.bool_)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.learned = np.repeat(learn, self.sizes)
        self.vocabulary = np.append(unpacked_keys(vocabulary), START)
        self.tokens = unpacked(tokens, np.uint32).astype(np.int64)

    def before(self, back: int) -> np.ndarray:
        """The token so many places earlier in the same document."""
        found = np.roll(self.tokens, back)
        for place in range(back):
            found[self.starts[self.sizes > place] + place] = len(self.vocabulary) - 1
        return found

    def contexts(self, length: int, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of the distinct contexts of two words or more, and the context of each token.

        A context is the sequence that ends one token earlier, so the places ``shorter`` of
        those tell contexts apart. Documents start with a context of their own.
        """
        context = np.roll(shorter, 1)
        context[self.starts] = len(shorter)
        # A token for each context; some sequences end a document and are none.
        token = np.full(len(shorter) + 1, -1)
        token[context] = np.arange(len(shorter))
        used = token >= 0
        context, token = (np.cumsum(used) - 1)[context], token[used]
        keys = self.vocabulary[self.before(1)[token]]
        for back in range(2, length + 1):
            keys = mixed(keys, self.vocabulary[self.before(back)[token]])
        return keys, context

    def sequences(self, length: int, counts: list[np.ndarray], alone: np.ndarray | None, shorter: np.ndarray | None = None) -> Sequences:
        """``counts`` are those of each token's shorter sequences; ``shorter`` is the place of the longest of them, which no other shard holds where ``alone``.

        Single words count as contexts, all followed by the same mark.
        """
        if length < 2:
            keys, number = np.unique(self.vocabulary, return_inverse=True)
            context = number[self.before(1) if length else self.tokens]
        else:
            keys, context = self.contexts(length, shorter)
        split, only = np.ones(len(keys), np.int64), np.zeros(len(keys), np.bool_)
        if length:
            # A context is the sequence that ends one token earlier; as many documents start as end.
            seen = np.roll(counts[length - 1], 1)
            seen[self.starts] = counts[0][-1]
            split[context] += seen // PART_TOKENS
            here = np.roll(alone, 1)
            here[self.starts] = False
            only[context] = here
        starts = np.cumsum(split) - split
        keys = mixed(np.repeat(keys, split), (np.arange(split.sum()) - np.repeat(starts, split)).astype(np.uint64))
        by = np.argsort(keys)
        parts = np.empty(len(by), np.int64)
        parts[by] = np.arange(len(by))
        part = starts[context]
        if len(keys) > len(split):
            part += (self.vocabulary[self.tokens] % split[context].astype(np.uint64)).astype(np.int64)
        size, of = len(self.vocabulary), parts[part]
        if length:
            both, place = distinct(of * size + self.tokens)
            of, last = np.divmod(both, size)
        else:
            place, of, last = of, np.arange(len(keys)), np.full(len(keys), size - 1)
        # 48 bits tell the words after one part of a context apart.
        return Sequences(keys[by], of, self.vocabulary[last] >> np.uint64(16), place, parts, starts, context, np.repeat(only, split)[by], np.repeat(split > 1, split)[by])

    def counted(self, s: Sequences, lower: np.ndarray | None, unit: float) -> tuple[np.ndarray, np.ndarray]:
        """How often each sequence stands in documents to learn from, and how many units its last word has after the shorter context."""
        n, units = np.bincount(s.place, self.learned, len(s.of)).astype(np.int64), np.zeros(len(s.of), np.int64)
        if lower is not None:
            units[s.place] = np.round(lower / unit)
        return n, units

    def answered(self, s: Sequences, answer: list[tuple], lower: np.ndarray | None, unit: float) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The count of each sequence in all shards, the sums of each part of a context, and where no other shard holds the sequence.

        Answers are unpacked one bucket at a time, since those to a whole shard take more memory than its tokens.
        """
        n, units = self.counted(s, lower, unit)
        sums, only = [np.zeros(len(s.keys), np.int64) for _ in range(RELIABLE + 2)], s.alone[s.of]
        if only.any():
            own = np.cumsum(s.alone)
            for values, found in zip(sums, summed(own[s.of[only]] - 1, n[only], units[only], own[-1])):
                values[s.alone] = found
        asked, parts = np.flatnonzero(~only), np.flatnonzero(~s.alone)
        first = first_part = 0
        for known, known_sums in answer:
            known, known_sums = unpacked(known, np.int64), unpacked(known_sums, np.int64).reshape(RELIABLE + 2, -1)
            own, first = asked[first : first + len(known)], first + len(known)
            n[own], only[own] = known >> 1, known & 1 > 0
            own, first_part = parts[first_part : first_part + known_sums.shape[1]], first_part + known_sums.shape[1]
            for values, found in zip(sums, known_sums):
                values[own] = found
        if (first, first_part) != (len(asked), len(parts)):
            raise ValueError(f"{first} of {len(asked)} sequences and {first_part} of {len(parts)} contexts were answered")
        return n, sums, only

    def probabilities(self, answers: list[list[tuple]], model: BackoffModel) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray | None, np.ndarray | None]:
        """Of every token after 0, 1, ... context words as far as there are answers, the counts of these sequences, where no other shard holds the longest, and its place."""
        size, found, counts, alone, place = model.tokens + model.vocabulary + 1, [], [], None, None
        for i, answer in enumerate(answers):
            s = self.sequences(i, counts, alone, place)
            n, sums, only = self.answered(s, answer, found[-1] if i else None, grain(i, model))
            alone, n, place = only[s.place], n[s.place], s.place
            # What belongs to sequences is done with; the rest is about tokens and contexts.
            s.of = s.words = s.place = only = None
            counts.append(n)
            if i == 0:
                found.append((n + 1) / size)
                continue
            whole_context = lambda values: np.add.reduceat(values[s.parts], s.starts)
            factors, total, lower = model.discounts[i], whole_context(sums[0]), whole_context(sums[-1])
            freed = np.zeros(len(total))
            for r in range(1, RELIABLE + 1):
                freed += r * (1 - factors[r]) * whole_context(sums[r])
            # A context whose counts are all reliable still keeps the share of one more count for other words.
            sums = None
            whole = np.where(freed > 0, total, total + 1)
            rest = np.maximum(1 - lower * grain(i, model), 1e-12)
            weight = np.where(total > 0, np.where(freed > 0, freed, 1.0) / whole / rest, 1.0)
            found.append(np.where(n > 0, discounted(n, factors) / whole[s.context], weight[s.context] * found[-1]))
        return found, counts, alone, place


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct ``keys`` and the place of each key among them; sorts keys and positions as one number if they fit."""
    bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()).bit_length() + bits > 63:
        return np.unique(keys, return_inverse=True)
    both = keys << bits
    both |= np.arange(len(keys))
    both.sort()
    at = both & ((1 << bits) - 1)
    both >>= bits
    new = np.append(True, both[1:] != both[:-1])
    place = np.empty(len(keys), np.int64)
    place[at] = np.cumsum(new) - 1
    return both[new], place


def summed(of: np.ndarray, n: np.ndarray, units: np.ndarray, size: int) -> np.ndarray:
    """Per part of a context: the count of all that follows, how many words follow once, twice, up to ``RELIABLE`` times, and the units of the seen ones."""
    sums = np.empty((RELIABLE + 2, size), np.int64)
    sums[0], sums[-1] = np.bincount(of, n, size), np.bincount(of, units * (n > 0), size)
    for r in range(1, RELIABLE + 1):
        sums[r] = np.bincount(of[n == r], minlength=size)
    return sums


def count_sizes(n: np.ndarray) -> list[int]:
    """How many sequences are seen, how often in all, and how many are seen 0, 1, ... times."""
    return [int((n > 0).sum()), int(n.sum()), 0, *np.bincount(np.minimum(n, RELIABLE + 2), minlength=RELIABLE + 3)[1 : RELIABLE + 2].tolist()]


def grain(length: int, model: BackoffModel) -> float:
    """The unit of the probabilities sent with sequences of a length; those of single words are whole counts."""
    return 1 / (model.tokens + model.vocabulary + 1) if length == 1 else GRAIN


def discounted(n: np.ndarray, factors: list[float]) -> np.ndarray:
    return n * np.asarray(factors)[np.minimum(n, RELIABLE + 1)]


def discounts(counts: list[int]) -> list[float]:
    """Good-Turing factor per count, given how many sequences have each; 1 above ``RELIABLE`` and where too few sequences tell."""
    share = (RELIABLE + 1) * counts[RELIABLE + 1] / max(1, counts[1])
    found = [1.0] * (RELIABLE + 2)
    for r in range(1, RELIABLE + 1):
        expected = (r + 1) * counts[r + 1] / (r * max(1, counts[r]))
        ratio = (expected - share) / (1 - share) if share < 1 else 1.0
        found[r] = ratio if 0 < ratio < 1 else 1.0
    return found


def in_shards(docs: DataFrame, learn: Column, keep: list[str]) -> DataFrame:
    """One row per shard. They are saved, so that a shard asks and is answered under the same id whatever is computed anew."""
    rows = docs.select(F.struct("doc_id", *keep).alias("doc"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")

    def close(owners, learned, sizes, words) -> pa.RecordBatch:
        words = pa.chunked_array(words, pa.string()).dictionary_encode()
        found = words.chunk(0).dictionary if words.num_chunks else pa.array([], pa.string())
        ids = np.concatenate([np.empty(0, np.int64), *(c.indices.to_numpy() for c in words.chunks)])
        sizes = np.concatenate(sizes) + 1
        tokens = np.full(sizes.sum(), len(found))
        inside = np.ones(len(tokens), np.bool_)
        inside[np.cumsum(sizes) - 1] = False
        tokens[inside] = ids
        hashes = np.append(word_hashes(found.cast(pa.binary()).to_pylist()), END)
        # Common words get small numbers, which pack well; equally common ones stand in the order of their hashes.
        by = np.lexsort((hashes, -np.bincount(tokens, minlength=len(hashes))))
        number = np.empty(len(by), np.uint32)
        number[by] = np.arange(len(by))
        owner = pa.concat_arrays(owners)
        columns = [packed(sizes), packed(np.concatenate(learned)), packed_keys(hashes[by]), packed(number[tokens])]
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(owner)], pa.int32()), owner), *(pa.array([c], pa.binary()) for c in columns)],
            names=["docs", "sizes", "learned", "vocabulary", "tokens"],
        )

    def cut(batches) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = batch.slice(first, ROWS)
                split = pc.ascii_split_whitespace(pc.fill_null(pc.ascii_lower(part.column(2)), ""))
                words, owner = split.flatten(), pc.list_parent_indices(split)
                filled = pc.not_equal(words, "")
                sizes = np.bincount(owner.filter(filled).to_numpy(), minlength=part.num_rows)
                parts.append((part.column(0), part.column(1).to_numpy(zero_copy_only=False), sizes, words.filter(filled)))
                size += len(parts[-1][3])
                if size >= SHARD_TOKENS:
                    yield close(*zip(*parts))
                    parts, size = [], 0
        if parts:
            yield close(*zip(*parts))

    kind = rows.schema["doc"].dataType.simpleString()
    shards = rows.mapInArrow(cut, f"docs array<{kind}>, sizes binary, learned binary, vocabulary binary, tokens binary")
    return saved(shards.withColumn("shard", F.monotonically_increasing_id()))


def opened(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, Shard]]:
    names = ("shard", "sizes", "learned", "vocabulary", "tokens")
    for i in range(rows.num_rows):
        shard, *columns = (rows[name][i].as_py() for name in names)
        yield shard, Shard(*columns)


def in_order(rows: pa.Table) -> list[list[tuple]]:
    """The answers to a shard by length of context and then bucket, still packed: counts of its sequences, and the sums of the parts of its contexts."""
    parts: dict[int, list] = {}
    for length, bucket, n, sums in zip(*(rows[name].to_pylist() for name in ("length", "bucket", "n", "sums"))):
        parts.setdefault(length, []).append((bucket, n, sums))
    return [[part[1:] for part in sorted(found, key=lambda part: part[0])] for _, found in sorted(parts.items())]


def packed_block(keys: np.ndarray, split: np.ndarray, of: np.ndarray, words: np.ndarray, n: np.ndarray, lower: np.ndarray) -> list[bytes]:
    """Sequences in the order of their contexts; ``lower`` is how likely each seen one is after the shorter context."""
    vocabulary, word = np.unique(words, return_inverse=True)
    after = np.bincount(of, minlength=len(keys))
    return [packed_keys(keys), packed(after << 1 | split), packed_keys(vocabulary), packed(word.astype(np.uint32)), packed(n), packed(lower * (n > 0))]


def unpacked_block(block: list[bytes]) -> tuple[np.ndarray, ...]:
    keys, after, vocabulary, word, n, lower = block
    keys, vocabulary = unpacked_keys(keys), unpacked_keys(vocabulary)
    after = unpacked(after, np.int64)
    of = np.repeat(np.arange(len(keys)), after >> 1)
    return keys, after & 1 > 0, of, vocabulary[unpacked(word, np.uint32)], unpacked(n, np.int64), unpacked(lower, np.int64)


def as_table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<binary>": pa.list_(pa.binary()), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def send(shards: DataFrame, answers: DataFrame | None, length: int, model: BackoffModel, turn: int, turns: int) -> DataFrame:
    """The distinct sequences of every shard with ``length`` context words, cut where the next bucket begins.

    Their counts are those in documents to learn from; with 0 a shard only asks. Each
    of the ``turns`` serves its own buckets, which bounds what is on disk at once.
    """
    plain = model.without_tables()

    def blocks(number: int, shard: Shard, known: list[list[tuple]]) -> Iterator[tuple]:
        found, counts, alone, place = shard.probabilities(known, plain)
        s = shard.sequences(length, counts, alone, place)
        n, lower = shard.counted(s, found[-1] if length else None, grain(length, plain))
        # The start of a document is a context that is always sent, so there is a block to carry the sizes of the counts kept here.
        sent = ~s.alone[s.of]
        sizes, keys, of = count_sizes(n[~sent]), s.keys[~s.alone], (np.cumsum(~s.alone) - 1)[s.of[sent]]
        words, n, lower, split = s.words[sent], n[sent], lower[sent], s.split[~s.alone]
        bucket = ((keys >> np.uint64(32)) * np.uint64(plain.buckets)) >> np.uint64(32)
        edges = np.searchsorted(bucket, np.arange(plain.buckets + 1, dtype=np.uint64))
        inside = np.searchsorted(of, edges)
        for i in np.flatnonzero(np.diff(edges)).tolist():
            if i % turns == turn:
                part, own = slice(edges[i], edges[i + 1]), slice(inside[i], inside[i + 1])
                yield i, number, packed_block(keys[part], split[part], of[own] - edges[i], words[own], n[own], lower[own]), sizes
            sizes = None

    def ask(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, shard in opened(batch):
                yield from as_table(list(blocks(number, shard, [])), SENT).to_batches()

    def ask_on(mine: pa.Table, found: pa.Table) -> pa.Table:
        return as_table([row for number, shard in opened(mine) for row in blocks(number, shard, in_order(found))], SENT)

    shards = shards.drop("docs")
    if answers is None:
        return shards.mapInArrow(ask, SENT)
    return shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(ask_on, SENT)


def add_up(sent: DataFrame, keep: bool) -> DataFrame:
    """An answer for each shard that sent something, and a row without a shard for the model, which has its sequences if ``keep``.

    The last bit of an answered count tells that no other shard holds the sequence. It
    is never set if ``keep``, since the model's tables need all sequences.

    A shard backs off only from contexts that it has before a word never seen there.
    Of the others it is told how often they stand and which counts follow them, not how many
    of each or how likely these are. Parts of a split context are told in full.
    """

    def add(rows: pa.Table) -> pa.Table:
        bucket, shards = rows["bucket"][0].as_py(), rows["shard"].to_pylist()
        keys, split, of, words, n, lower = zip(*(unpacked_block(block.as_py()) for block in rows["block"]))
        key_ends, ends = np.cumsum([len(k) for k in keys]), np.cumsum([len(o) for o in of])
        known, context = np.unique(np.concatenate(keys), return_inverse=True)
        at = context[np.concatenate([o + end - len(k) for o, end, k in zip(of, key_ends, keys)])]
        words, n, lower = np.concatenate(words), np.concatenate(n), np.concatenate(lower)
        found, place = np.unique(mixed(known[at], words), return_inverse=True)
        one = np.empty(len(found), np.int64)
        one[place] = np.arange(len(place))
        # Only shards that have seen a sequence tell how likely it is, all of them the same.
        likely, seen = np.zeros(len(found), np.int64), n > 0
        likely[place[seen]] = lower[seen]
        n, at, words, lower = np.bincount(place, n, len(found)).astype(np.int64), at[one], words[one], likely
        sums, block = summed(at, n, lower, len(known)), None
        alone = (np.bincount(place, minlength=len(found)) == 1) & (not keep)
        if keep:
            by = np.argsort(at, kind="stable")
            by = by[n[by] > 0]
            block = packed_block(known, np.zeros(len(known), np.bool_), at[by], words[by], n[by], lower[by])
        sizes = np.sum([count_sizes(n), *(c for c in rows["counts"].to_pylist() if c)], axis=0).tolist()
        out = [(bucket, None, block, None, None, sizes)]
        for i, shard in enumerate(shards):
            if shard is not None:
                own, asked = place[ends[i] - len(of[i]) : ends[i]], context[key_ends[i] - len(keys[i]) : key_ends[i]]
                whole, told = split[i] | (np.bincount(of[i], n[own] == 0, len(asked)) > 0), sums[:, asked]
                told[1:-1] = np.minimum(told[1:-1], np.where(whole, told[0], 1))
                told[-1] *= whole
                out.append((bucket, shard, None, packed(n[own] << 1 | alone[own]), packed(told.ravel()), None))
        return as_table(out, ANSWERS)

    return saved(sent.groupBy("bucket").applyInArrow(add, ANSWERS))


def learn_and_score(
    docs: DataFrame, learn: Column, *keep: str, order: int = ORDER, known: BackoffModel | None = None, keep_model: bool = True
) -> tuple[DataFrame, BackoffModel]:
    """A model of the rows where ``learn`` holds, and the scores of all rows of ``docs``; ``known`` is used in place of a new model.

    Without ``keep_model`` the model's tables are not stored, and it can't score other documents.
    The scores have ``doc_id``, the columns ``keep``, ``n_tokens`` (words and the
    end), ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single words) and ``score`` (by the whole model).
    A null text counts as empty, and repeated rows count and are scored each. A very
    long text makes a longer shard; it is never cut.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = known or BackoffModel(order, int(size // BUCKET_BYTES) + 1)
    shards, answers = in_shards(docs, learn, list(keep)), None
    for length in range(model.order):
        # The longer the context, the more sequences there are.
        turns, parts = max(length, 1), []
        for turn in range(turns):
            sent = send(shards, answers, length, model, turn, turns)
            if known:
                sent = sent.union(known.tables[length].where(F.col("bucket") % turns == turn))
            parts.append(add_up(sent, keep_model and not known))
        found = reduce(DataFrame.union, parts)
        mine = found.where("shard is not null").select("shard", F.lit(length).alias("length"), "bucket", "n", "sums")
        answers = mine if answers is None else answers.union(mine)
        if known:
            continue
        table = found.where("shard is null")
        if keep_model:
            model.tables[length] = table.select("bucket", "shard", "block", F.lit(None).cast("array<long>").alias("counts"))
        distinct, total, *counts = (n or 0 for n in table.agg(*(F.sum(F.col("counts")[i]) for i in range(RELIABLE + 4))).first())
        model.discounts[length] = discounts(counts)
        if length == 0:
            model.tokens, model.vocabulary = total, distinct
    return scores(shards, answers, model), model


def scores(shards: DataFrame, answers: DataFrame, model: BackoffModel) -> DataFrame:
    plain = model.without_tables()

    def evaluate(mine: pa.Table, found: pa.Table) -> pa.Table:
        tables = []
        for i, (_, shard) in enumerate(opened(mine)):
            (base, *_, best), (n, *_), *_ = shard.probabilities(in_order(found), plain)
            add = lambda values: np.add.reduceat(values, shard.starts)
            columns = {
                "doc": mine["docs"][i].values,
                "n_tokens": shard.sizes,
                "n_known": add((n > 0).astype(np.int64)),
                "train_tokens": np.full(len(shard.sizes), plain.tokens, np.int64),
                "base_score": add(np.log10(base)),
                "score": add(np.log10(best)),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    kind = shards.schema["docs"].dataType.elementType.simpleString()
    schema = f"doc {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    found = shards.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(evaluate, schema)
    return found.select("doc.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def train(docs: DataFrame, order: int = ORDER) -> BackoffModel:
    """Learn from all texts of ``docs``."""
    return learn_and_score(docs, F.lit(True), order=order)[1]


def score(docs: DataFrame, model: BackoffModel, *keep: str) -> DataFrame:
    """Scores of ``docs`` under a model learnt before; the columns are those of ``learn_and_score``."""
    return learn_and_score(docs, F.lit(False), *keep, known=model)[0]
