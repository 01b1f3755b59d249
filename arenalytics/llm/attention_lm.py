"""Log probability of whole texts under a small causal self-attention model.

A text is its words with A-Z in lower case, then one end. The model works on
subword ids; which ids follow each other inside words, and how often a word
starts with an id, is counted over all training texts. One attention layer
reads the ids so far and shifts probability between classes of ids, such as
those of one language. Inside a class the counts decide, so a softmax over few
classes gives a probability for every id of the vocabulary.

Texts are read in windows: each starts with ids of the window before it, which
only serve as context, so every id is scored once. Windows of many texts go
through masked attention together.

A word's probability is a mixture of what its ids give and its share in the
training texts. Both are distributions over words, so the mixture is one.

The attention layer and the classes are learned from every training text, like
the counts. The texts are dealt into parts; in each of ``ROUNDS`` rounds Spark
tasks sum the gradients over one part, and the driver moves the weights. Only
sums of a fixed size reach the driver. Small corpora are gone through repeatedly.

For comparison each text also gets the score of a smoothed unigram model of words.
The counts of the most frequent words (``COMMON_WORDS``) are sent to every task;
the other words of a text travel to their counts with what their ids give.

Null texts count as empty and have an end only. Without training texts all
counts are zero. Repeated rows are scored and counted as often as they occur.
An empty table gives an empty result. Other columns of the input are ignored.
"""

from __future__ import annotations

import copy
import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..runtime import materialize, run_folder
from .subwords import SubwordEncoder, worker_encoder
from .words import lower_word_codes, row_schema, row_slices, segment_sums, spread, text_groups, unpacked

COMMON_WORDS = 1 << 17
SYMBOLS = 1_000
CLASSES = 48
WIDTH = 16
SCORED, CONTEXT = 32, 16
#: Weight of the words' shares in the mixture.
SHARE_WEIGHT = 0.2
SEED = 5
ROUNDS, RATE = 64, 0.06
#: Subword ids that a part of the training texts holds at least.
PART_IDS = 50_000
#: Subword ids that a task of a training round reads, and at least for each number it sends.
TASK_IDS, IDS_A_SUM = 20_000_000, 100
#: Windows whose steps stay in a processor's cache, and windows whose gradients are summed by symbol at once.
_WINDOWS_AT_ONCE, _WINDOWS_A_SUM = 32, 512
_NEVER = -30.0
#: Exponents stay within this size, so that sums of exponentials stay finite.
_LARGEST = 50


def text_words(text: str | None) -> list[bytes]:
    """The words of one text, as ``lower_word_codes`` finds them in many."""
    # Bytes fold only A-Z and split only at ASCII white space.
    return (text or "").encode().lower().split()


@dataclass
class Counts:
    """Id statistics of the training texts, reduced to ``symbols``.

    Symbols are the most frequent ids, one for all rarer ids that open a word,
    one for all rarer ids that continue one, the end of a text, and its start.
    """

    symbol_of: np.ndarray  # vocabulary id -> symbol
    share: np.ndarray  # natural log of an id's share in its symbol
    opens: np.ndarray  # whether a symbol opens a word (the end does)
    follow: np.ndarray  # log probability of a symbol (column) after another (row)

    @property
    def end(self) -> int:
        return len(self.opens) - 2

    @property
    def start(self) -> int:
        return len(self.opens) - 1


def choose_symbols(frequency: np.ndarray, opens_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(symbol_of, opens)`` from how often each vocabulary id occurs."""
    top = np.sort(np.argsort(-frequency, kind="stable")[:SYMBOLS])
    symbol_of = np.where(opens_word, len(top), len(top) + 1)
    symbol_of[top] = np.arange(len(top))
    return symbol_of, np.concatenate([opens_word[top], [True, False, True, False]])


def id_counts(
    first: np.ndarray, last: np.ndarray, inside: np.ndarray, pairs: np.ndarray, symbol_of: np.ndarray, opens: np.ndarray, texts: int
) -> Counts:
    """Counts from how often each id opens, closes and continues a word.

    ``pairs`` says how often a symbol (column) continues another (row).
    """
    n = len(opens)
    total = first + inside + 0.5
    share = np.log(total / np.bincount(symbol_of, total, n)[symbol_of])
    openers = np.where(opens, np.bincount(symbol_of, first, n) + 0.5, 0)
    openers[n - 2] = texts + 0.5
    openers /= openers.sum()
    continuing = np.where(opens, 0, np.bincount(symbol_of, inside, n) + 0.5)
    continuing[n - 1] = 0
    continuing /= continuing.sum()
    closed = np.bincount(symbol_of, last, n)
    table = np.where(opens, 0, pairs)
    seen = table.sum(1) + closed
    # A few counts from the general distributions stand behind every row.
    table = (table + 2.5 * continuing + np.outer(closed + 2.5, openers)) / (seen + 5)[:, None]
    table[n - 2 :] = openers
    return Counts(symbol_of, share, opens, np.log(np.maximum(table, np.exp(_NEVER))))


def rows_of(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``table[places]`` for places known to exist, in half the time."""
    return np.take(table, places, axis=0, mode="clip")


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` over the rows of all windows; many small products are faster than one of long columns."""
    return (a.transpose(0, 2, 1) @ b).sum(0)


def windows(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (windows x CONTEXT + SCORED) into sequences laid end to end, and which belong to the sequence."""
    starts = np.cumsum(lengths) - lengths
    number = -(-lengths // SCORED)
    first = np.repeat(starts, number)
    begin = first + spread(number, np.zeros(len(lengths), np.int64)) * SCORED
    places = begin[:, None] + np.arange(-CONTEXT, SCORED)
    stop = np.repeat(starts + lengths, number)
    inside = (places >= first[:, None]) & (places < stop[:, None])
    return np.where(inside, places, begin[:, None]), inside


@dataclass
class SymbolVectors:
    """What the layer makes of each symbol, which does not depend on its place.

    The last row stands for places outside a text: its values are zero, also in
    the last column, which is one for symbols and so sums the weights.
    """

    embed: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray  # its part in the scores of the classes that follow it
    offsets: np.ndarray  # by places in a window: read (row) from (column)
    steep: bool  # whether exponents could get too large


class AttentionModel:
    """Class probabilities from one causal attention layer on top of the counts."""

    def __init__(self, counts: Counts, classes: np.ndarray, seed: int = SEED):
        rng = np.random.default_rng(seed)
        n, c = len(counts.opens), int(classes.max()) + 1
        self.counts, self.classes = counts, classes
        grouped = np.zeros((n, c))
        np.add.at(grouped.T, classes, np.exp(counts.follow).T)
        self.class_follow = np.log(np.maximum(grouped, np.exp(_NEVER))).astype(np.float32)
        # What the counts say about a symbol once its class is known.
        self.within = (counts.follow - self.class_follow[:, classes]).astype(np.float32)
        self.class_opens = np.zeros(c, bool)
        self.class_opens[classes[counts.opens]] = True
        normal = lambda *shape: rng.normal(0, 0.25, shape).astype(np.float32)
        self.weights = {
            "embed": normal(n, WIDTH),
            "query": normal(WIDTH, WIDTH),
            "key": normal(WIDTH, WIDTH),
            "value": normal(WIDTH, WIDTH),
            "near": np.zeros(CONTEXT + SCORED, np.float32),
            "out": np.zeros((WIDTH, c), np.float32),
        }
        ahead = np.arange(CONTEXT + SCORED)[:, None] - np.arange(CONTEXT, CONTEXT + SCORED)
        self.distance = np.maximum(-ahead, 0)
        self.future = np.where(ahead > 0, _NEVER * 1e3, 0).astype(np.float32)

    def vectors(self) -> SymbolVectors:
        w = self.weights
        embed = w["embed"]
        query, key, value = embed @ w["query"] * embed.dtype.type(WIDTH**-0.5), embed @ w["key"], embed @ w["value"]
        longest = lambda m: np.sqrt((m**2).sum(1).max())
        steepest = max(longest(query) * longest(key), (longest(embed) + longest(value)) * longest(w["out"].T))
        value = np.append(value, np.ones_like(value[:, :1]), axis=1)
        tables = (np.append(m, np.zeros_like(m[:1]), axis=0) for m in (embed, query, key, value, embed @ w["out"] + self.class_follow))
        return SymbolVectors(*tables, w["near"][self.distance] + self.future, steepest > _LARGEST)

    def forward(self, symbols: np.ndarray, vectors: SymbolVectors):
        """Weight of each class after every scored position (a row each), and what training needs.

        Attention shares are left undivided: their total divides the much smaller sums of values.
        """
        here = symbols[:, CONTEXT:]
        q, k, v = rows_of(vectors.query, here), rows_of(vectors.key, symbols), rows_of(vectors.value, symbols)
        a = k @ q.transpose(0, 2, 1).copy()
        if vectors.steep:
            np.clip(a, -_LARGEST, _LARGEST, out=a)
        a += vectors.offsets
        np.exp(a, out=a)
        read = (a.transpose(0, 2, 1) @ v).reshape(-1, WIDTH + 1)
        shares = read[:, -1:]
        read = read[:, :-1] / shares
        z = read @ self.weights["out"]
        z += rows_of(vectors.own, here.ravel())
        if vectors.steep:
            np.clip(z, -_LARGEST, _LARGEST, out=z)
        np.exp(z, out=z)
        return z, (q, k, v, a, shares, read)

    def gradients(self, symbols, inside, targets, vectors: SymbolVectors | None = None):
        """Mean loss over scored positions and its gradients; ``targets`` are the classes that follow."""
        w, vectors = self.weights, vectors or self.vectors()
        outside, dtype = len(w["embed"]), w["embed"].dtype
        symbols = np.where(inside, symbols, outside)
        real = inside[:, CONTEXT:] / dtype.type(inside[:, CONTEXT:].sum())
        back = np.concatenate([w["key"].T, w["value"].T]), w["query"].T.copy(), w["out"].T.copy()
        dx = np.empty((*symbols.shape, WIDTH), dtype)
        loss, sums = 0.0, [0.0] * 4
        for start in range(0, len(symbols), _WINDOWS_AT_ONCE):
            part = slice(start, start + _WINDOWS_AT_ONCE)
            more, *found = self._slopes(symbols[part], real[part].reshape(-1, 1), targets[part].ravel(), vectors, back, dx[part])
            loss += more
            sums = [s + f for s, f in zip(sums, found)]
        query, key_value, near, out = sums
        # Rows of the same symbol, one after the other.
        kinds = symbols.ravel().astype(np.uint16)
        order = np.argsort(kinds, kind="stable")
        kinds = kinds[order]
        begin = np.flatnonzero(np.append(True, kinds[1:] != kinds[:-1]))
        embed = np.zeros((outside + 1, WIDTH), dtype)
        embed[kinds[begin]] = np.add.reduceat(rows_of(dx.reshape(-1, WIDTH), order).T.copy(), begin, axis=1).T
        return loss, {
            "embed": embed[:outside],
            "query": query,
            "key": key_value[:, :WIDTH],
            "value": key_value[:, WIDTH:],
            "near": np.bincount(self.distance.ravel(), near.ravel(), len(w["near"])).astype(np.float32),
            "out": out,
        }

    def _slopes(self, symbols, real, targets, vectors: SymbolVectors, back, dx):
        """Loss of a few windows and its gradients by query, key and value, distance and class weights.

        ``real`` is what each scored position counts. Those by the symbols' own
        vectors are written to ``dx``.
        """
        back_key_value, back_query, back_out = back
        by_window = lambda m: m.reshape(len(symbols), -1, m.shape[-1])
        dz, (q, k, v, a, shares, read) = self.forward(symbols, vectors)
        total = dz @ np.ones(dz.shape[1], dz.dtype)
        places = np.arange(0, dz.size, dz.shape[1]) + targets
        chance = dz.ravel()[places]
        loss = -(np.log(np.maximum(chance / total, np.exp(_NEVER))) @ real[:, 0])
        dz.ravel()[places] = chance - total
        scale = real / total[:, None]
        dh = dz @ back_out
        dh *= scale
        # The gradient of the undivided sums, and of their total in the last row.
        dread = dh / shares
        dsums = np.empty((len(symbols), WIDTH + 1, SCORED), dz.dtype)
        dsums[:, :-1] = by_window(dread).transpose(0, 2, 1)
        dsums[:, -1] = ((dread * read) @ np.full(WIDTH, -1, dz.dtype)).reshape(-1, SCORED)
        x = rows_of(vectors.embed, symbols)
        here = x[:, CONTEXT:]
        read = by_window(read)
        read += here
        read *= by_window(scale)
        ds = v @ dsums
        ds *= a
        dkv = np.empty((*symbols.shape, 2 * WIDTH), dz.dtype)
        np.matmul(ds, q, out=dkv[..., :WIDTH])
        np.matmul(a, by_window(dread), out=dkv[..., WIDTH:])
        dq = ds.transpose(0, 2, 1) @ k
        dq *= dq.dtype.type(WIDTH**-0.5)
        np.matmul(dkv, back_key_value, out=dx)
        dh = by_window(dh)
        dh += dq @ back_query
        dx[:, CONTEXT:] += dh
        return loss, products(here, dq), products(x, dkv), ds.sum(0), products(read, by_window(dz))

    def gradient_sums(self, sequences: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Gradients of all weights, one after the other, summed over every position; then the loss and the positions.

        ``sequences`` holds symbols from start to end, laid end to end.
        """
        places, inside = windows(lengths - 1)
        # Each sequence has one symbol more than it has predictions.
        places += np.repeat(np.arange(len(lengths)), -(-(lengths - 1) // SCORED))[:, None]
        vectors, following = self.vectors(), np.append(self.classes[sequences[1:]], 0)
        sums = np.zeros(sum(w.size for w in self.weights.values()) + 2)
        for start in range(0, len(places), _WINDOWS_A_SUM):
            at, real = places[start : start + _WINDOWS_A_SUM], inside[start : start + _WINDOWS_A_SUM]
            loss, slopes = self.gradients(rows_of(sequences, at), real, rows_of(following, at[:, CONTEXT:]), vectors)
            sums += real[:, CONTEXT:].sum() * np.concatenate([*(slopes[name].ravel() for name in self.weights), [loss, 1]])
        return sums

    def train(self, round_sums, rounds: int = ROUNDS) -> list[float]:
        """Adam steps; ``round_sums(model, i)`` gives the ``gradient_sums`` of round i over its texts."""
        # Tasks need neither the counts nor what they say inside a class.
        learner = copy.copy(self)
        learner.counts = learner.within = None
        losses, mean, square = [], 0.0, 0.0
        sizes = np.cumsum([w.size for w in self.weights.values()])
        for step in range(1, rounds + 1):
            *slope, loss, positions = round_sums(learner, step - 1)
            losses.append(loss / max(positions, 1))
            slope = np.array(slope) / max(positions, 1)
            mean = 0.9 * mean + 0.1 * slope
            square = 0.99 * square + 0.01 * slope**2
            usual = np.sqrt(square / (1 - 0.99**step)) + 1e-8
            rate = RATE * min(1, step / 4) * (1 - step / (rounds + 1))
            moves = np.split(rate * mean / (1 - 0.9**step) / usual, sizes[:-1])
            for weights, move in zip(self.weights.values(), moves):
                weights -= move.reshape(weights.shape).astype(np.float32)
        return losses

    def score(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of what follows each symbol, and of a new word (or the end) following it.

        Texts run from start to last id and lie end to end.
        """
        vectors, outside = self.vectors(), len(self.weights["embed"])
        following = np.append(symbols[1:], self.counts.end)
        following[np.cumsum(lengths) - 1] = self.counts.end
        wanted = self.classes[following]
        sums = np.stack([np.ones(len(self.class_opens)), self.class_opens]).astype(np.float32)
        places, inside = windows(lengths)
        chance, fresh = np.zeros(len(symbols), np.float32), np.zeros(len(symbols), np.float32)
        done = 0
        for start in range(0, len(places), _WINDOWS_AT_ONCE):
            at, real = places[start : start + _WINDOWS_AT_ONCE], inside[start : start + _WINDOWS_AT_ONCE]
            z, _ = self.forward(np.where(real, rows_of(symbols, at), outside), vectors)
            real = np.flatnonzero(real[:, CONTEXT:])
            # Scored positions come in the order of the symbols.
            part = slice(done, done := done + len(real))
            total, opening = (np.log(z @ s)[real] for s in sums)
            chance[part] = np.log(z.ravel()[real * z.shape[1] + wanted[part]]) - total
            fresh[part] = opening - total
        return chance + self.within[symbols, following], fresh


def shared_texts(sequences: np.ndarray, lengths: np.ndarray, symbols: int) -> np.ndarray:
    """How much each two symbols (row up to column) occur in the same texts, summed over the texts."""
    text = np.repeat(np.arange(len(lengths)), lengths)
    seen = np.bincount(text * symbols + sequences, minlength=len(lengths) * symbols).reshape(-1, symbols)
    seen = np.log1p(seen, dtype=np.float32)
    return np.triu(seen.T @ seen)


def symbol_classes(counts: Counts, shared: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Group symbols that occur in the same texts (``shared_texts``); openers and others stay apart."""
    n = len(counts.opens)
    if not shared.any():
        return np.concatenate([counts.opens[:-2], [2, 3]]).astype(np.int64)
    shared = shared + np.triu(shared, 1).T
    norms = np.maximum(np.sqrt(np.diag(shared)), 1e-6)
    values, vectors = np.linalg.eigh(shared / np.outer(norms, norms))
    points = vectors[:, -12:] * np.sqrt(np.maximum(values[-12:], 0))
    rng, found = np.random.default_rng(SEED), np.zeros(n, np.int64)
    used = 0
    for side in (counts.opens, ~counts.opens):
        members = np.flatnonzero(side & (np.arange(n) < counts.end))
        k = min(classes // 2 - 1, len(members))
        centres = points[rng.choice(members, k, replace=False)]
        for _ in range(12):
            nearest = ((points[members, None] - centres) ** 2).sum(2).argmin(1)
            for c in range(k):
                if (nearest == c).any():
                    centres[c] = points[members[nearest == c]].mean(0)
        _, numbered = np.unique(nearest, return_inverse=True)
        found[members] = used + numbered
        used += int(numbered.max()) + 1
    found[counts.end], found[counts.start] = used, used + 1
    return found


def _count_batches(batches):
    for batch in row_slices(batches):
        texts = [t or "" for t in batch.column(0).to_pylist()]
        for start, stop in text_groups(texts):
            codes, distinct, _ = lower_word_codes(texts[start:stop])
            numbers = np.bincount(codes, minlength=len(distinct))
            yield pa.RecordBatch.from_arrays([distinct.cast(pa.binary()), pa.array(numbers)], names=["word", "n"])


def _ids(encoder: SubwordEncoder, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words one after the other, and how many each has."""
    ids, lengths = encoder.joined_word_ids(list(map(bytes.decode, words)))
    return ids.astype(np.int64), lengths


_OPENS, _CLOSES, _CONTINUES = range(3)


def _piece_batches(batches, vocabulary):
    """Rows (kind, id before, id, n): where ids stand in words, summed over a batch of distinct words."""
    encoder = worker_encoder(vocabulary)
    size = len(encoder.opens_word)
    for batch in row_slices(batches):
        ids, lengths = _ids(encoder, unpacked(batch.column(0)))
        n = np.repeat(batch.column(1).to_numpy(), lengths)
        ends = np.cumsum(lengths)
        first = np.zeros(len(ids), bool)
        first[ends - lengths] = True
        before = np.append(0, ids[:-1])
        key = np.concatenate([ids[first], size**2 + ids[ends - 1], 2 * size**2 + (before * size + ids)[~first]])
        numbers = np.concatenate([n[first], n[ends - 1], n[~first]])
        keys, place = np.unique(key, return_inverse=True)
        sums = np.bincount(place, numbers, len(keys)).astype(np.int64)
        columns = [keys // size**2, keys // size % size, keys % size, sums]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["kind", "before", "id", "n"])


def _symbol_batches(batches, symbol_of):
    for batch in batches:
        before, after = (pa.array(symbol_of[c.to_numpy()]) for c in batch.columns[:2])
        yield pa.RecordBatch.from_arrays([before, after, batch.column(2)], names=["before", "id", "n"])


def _symbol_sequences(encoder, counts: Counts, codes: np.ndarray, distinct: list[bytes], bounds: np.ndarray, end: bool):
    """Symbols of texts (``word_codes``) laid end to end and their lengths; ids of each word and their log share in their symbols."""
    ids, lengths = _ids(encoder, distinct)
    starts = np.cumsum(lengths) - lengths
    per_word = lengths[codes] if len(codes) else np.zeros(0, np.int64)
    flat = ids[spread(per_word, starts[codes])] if len(codes) else np.zeros(0, np.int64)
    edges = np.concatenate([[0], np.cumsum(per_word)])[bounds]
    sizes = np.diff(edges) + 1 + end
    symbols = np.full(int(sizes.sum()), counts.end, np.int64)
    opening = np.cumsum(sizes) - sizes
    symbols[opening] = counts.start
    symbols[spread(sizes - 1 - end, opening + 1)] = counts.symbol_of[flat]
    shares = segment_sums(counts.share[ids], np.append(starts, len(ids)))
    return symbols, sizes, per_word, shares[codes] if len(codes) else np.zeros(0)


def _sequence_batches(batches, vocabulary: str, counts: Counts):
    """Rows (part, symbols): each text from start to end, as unsigned 16-bit integers."""
    encoder = worker_encoder(vocabulary)
    for batch in row_slices(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for start, stop in text_groups(texts):
            codes, distinct, bounds = lower_word_codes(texts[start:stop])
            symbols, sizes, *_ = _symbol_sequences(encoder, counts, codes, unpacked(distinct), bounds, True)
            edges = np.append(0, 2 * np.cumsum(sizes)).astype(np.int32)
            data = [None, pa.py_buffer(edges), pa.py_buffer(symbols.astype("<u2"))]
            rows = pa.Array.from_buffers(pa.binary(), len(sizes), data)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), rows], names=["part", "symbols"])


def _sum_batches(batches, sums_of):
    """Rows (place, value): the array ``sums_of(sequences, lengths)`` summed over all texts of a task, without zeros."""
    total = np.zeros(0)
    for batch in row_slices(batches, 200):
        texts = batch.column(0).to_pylist()
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) // 2
        if len(texts):
            found = sums_of(np.frombuffer(b"".join(texts), "<u2").astype(np.int64), lengths).ravel()
            total = total + found if len(total) else found.astype(np.float64)
    places = np.flatnonzero(total)
    for start in range(0, len(places), 100_000):
        some = places[start : start + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["place", "value"])


def task_count(spark, ids: int, sums: int = 0) -> int:
    """Tasks for ``ids`` subword ids: their size stays the same however large the corpus is.

    A task that sends ``sums`` numbers of its own reads enough ids to make up for it.
    """
    return max(spark.sparkContext.defaultParallelism, -(-ids // max(TASK_IDS, IDS_A_SUM * sums)))


def summed(sequences: DataFrame, sums_of, size: int, ids: int) -> np.ndarray:
    """``sums_of`` over the column ``symbols`` of all rows, which hold about ``ids``; only the ``size`` sums reach the driver."""
    rows = sequences.select("symbols").coalesce(task_count(sequences.sparkSession, ids, size))
    parts = rows.mapInArrow(lambda b: _sum_batches(b, sums_of), "place long, value double")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    return total


def train_attention(training: DataFrame, vocabulary: str, counts: Counts, ids: int) -> AttentionModel:
    """The attention layer learned from the column ``text`` of all rows, which hold about ``ids`` subword ids."""
    spark, n = training.sparkSession, len(counts.opens)
    parts = int(min(ROUNDS, max(1, ids // PART_IDS)))
    rows = training.select(F.pmod(F.monotonically_increasing_id(), F.lit(parts)).alias("part"), "text")
    rows = rows.mapInArrow(lambda b: _sequence_batches(b, vocabulary, counts), "part long, symbols binary")
    path = run_folder(spark, "sequences")
    # Each task writes one file per part, so that all tasks share each round.
    rows.repartition(task_count(spark, ids // parts)).write.partitionBy("part").parquet(path)
    sequences = spark.read.schema("symbols binary, part long").parquet(path)
    shared = summed(sequences, lambda s, lengths: shared_texts(s, lengths, n), n * n, ids).reshape(n, n)
    attention = AttentionModel(counts, symbol_classes(counts, shared))
    size = sum(w.size for w in attention.weights.values()) + 2
    if shared.any():
        attention.train(lambda model, i: summed(sequences.where(F.col("part") == i % parts), model.gradient_sums, size, ids // parts))
    return attention


@dataclass
class LanguageModel:
    """What scoring tasks need: the attention model, common words and totals of the training texts."""

    vocabulary: str
    attention: AttentionModel
    common: dict[bytes, int]
    tokens: int
    distinct: int
    texts: int


def fit_language_model(training: DataFrame, vocabulary: str) -> tuple[LanguageModel, DataFrame]:
    """The model and the table ``(word, n)`` of all words of ``training`` (``doc_id, text``)."""
    words = training.select("text").mapInArrow(_count_batches, "word binary, n long")
    words = materialize(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    texts = training.count()
    totals = words.agg(F.count(F.lit(1)).alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    common = dict(zip(common["word"].to_pylist(), common["n"].to_pylist()))

    pieces = words.mapInArrow(lambda b: _piece_batches(b, vocabulary), "kind long, before long, id long, n long")
    pieces = materialize(pieces.groupBy("kind", "before", "id").agg(F.sum("n").alias("n")), "pieces")
    encoder = SubwordEncoder(vocabulary)
    # At most three rows per vocabulary id, then at most one per pair of symbols.
    by_id = pieces.groupBy("kind", "id").agg(F.sum("n").alias("n")).toArrow()
    kinds, ids, numbers = (by_id[c].to_numpy() for c in ("kind", "id", "n"))
    size = len(encoder.opens_word)
    first, last, inside = (np.bincount(ids[kinds == k], numbers[kinds == k], size) for k in (_OPENS, _CLOSES, _CONTINUES))
    symbol_of, opens = choose_symbols(first + inside, encoder.opens_word)
    pairs = pieces.where(F.col("kind") == _CONTINUES).select("before", "id", "n")
    pairs = pairs.mapInArrow(lambda b: _symbol_batches(b, symbol_of), "before long, id long, n long")
    pairs = pairs.groupBy("before", "id").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros((len(opens), len(opens)))
    table[pairs["before"].to_numpy(), pairs["id"].to_numpy()] = pairs["n"].to_numpy()
    counts = id_counts(first, last, inside, table, symbol_of, opens, texts)

    attention = train_attention(training, vocabulary, counts, int((first + inside).sum()))
    distinct = totals["distinct"] + (texts > 0)
    return LanguageModel(vocabulary, attention, common, totals["n"] + texts, distinct, texts), words


def mixed_scores(
    model: LanguageModel, encoder: SubwordEncoder, codes: np.ndarray, distinct: list[bytes], bounds: np.ndarray, number: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Natural log probability of each text (``word_codes``) without its rare words, and the ids' part in that of each rare word.

    ``number`` counts the words in training and is -1 for rare ones.
    """
    symbols, sizes, pieces, shares = _symbol_sequences(encoder, model.attention.counts, codes, distinct, bounds, False)
    chance, fresh = model.attention.score(symbols, sizes)
    upto = np.append(0, np.cumsum(chance, dtype=np.float64))
    # Each text has one start symbol before its ids.
    stop = np.cumsum(pieces) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = stop - pieces
    rest = np.log(1 - SHARE_WEIGHT)
    own = upto[stop] - upto[start] - fresh[start] + fresh[stop] + shares + rest
    last = np.cumsum(sizes) - 1
    with np.errstate(divide="ignore"):
        known = np.log(SHARE_WEIGHT * np.maximum(number, 0) / max(model.tokens, 1))
        known_end = np.log(SHARE_WEIGHT * model.texts / max(model.tokens, 1))
    ends = np.logaddexp(known_end, chance[last].astype(np.float64) - fresh[last] + rest)
    common = number >= 0
    return segment_sums(np.where(common, np.logaddexp(known, own), 0), bounds) + ends, own[~common]


def _score_batches(batches, model: LanguageModel):
    encoder = worker_encoder(model.vocabulary)
    base = np.log10(model.tokens + 0.5 * (model.distinct + 1))
    for batch in row_slices(batches):
        texts = [t or "" for t in batch.column(1).to_pylist()]
        for start, stop in text_groups(texts):
            codes, words, bounds = lower_word_codes(texts[start:stop])
            distinct = unpacked(words)
            number = np.fromiter(map(model.common.get, distinct, repeat(-1)), np.int64, len(distinct))[codes]
            chances, own = mixed_scores(model, encoder, codes, distinct, bounds, number)
            common = number >= 0
            rare = np.concatenate([[0], np.cumsum(~common)])[bounds].astype(np.int32)
            travelling = pa.StructArray.from_arrays(
                [words.cast(pa.binary()).take(pa.array(codes[~common])), pa.array(own)], names=["word", "own"]
            )
            ends = np.log10(model.texts + 0.5) - base
            tokens = np.diff(bounds) + 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, stop - start),
                    pa.array(tokens),
                    pa.array(segment_sums(common.astype(np.int64), bounds).astype(np.int64) + (model.texts > 0)),
                    pa.array(segment_sums(np.log10(np.where(common, number + 0.5, 1)) - base, bounds) + ends),
                    pa.array(chances / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(rare), travelling),
                ],
                names=["row", "n_tokens", "n_known", "base_score", "score", "rare"],
            )


def score_texts(docs: DataFrame, model: LanguageModel, words: DataFrame, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs`` with ``n_tokens, n_known, train_tokens, base_score`` and ``score`` (log10)."""
    rows = docs.select(F.struct(F.monotonically_increasing_id().alias("number"), *keep).alias("row"), "text")
    scored = rows.mapInArrow(
        lambda batches: _score_batches(batches, model),
        row_schema(rows, "n_tokens long, n_known long, base_score double, score double, rare array<struct<word: binary, own: double>>"),
    )
    scored = materialize(scored, "scored")
    found = F.coalesce("n", F.lit(0))
    # The log of a sum of two exponentials; words without a count have only the ids' part.
    share = F.log(F.col("n") * (SHARE_WEIGHT / max(model.tokens, 1)))
    mixed = F.greatest(share, "own") + F.coalesce(F.log1p(F.exp(-F.abs(share - F.col("own")))), F.lit(0.0))
    rare = (
        scored.select(F.col("row.number").alias("number"), F.inline("rare"))
        .join(words, "word", "left")
        .groupBy("number")
        .agg(
            F.sum(F.log10(found + 0.5)).alias("more"),
            F.count_if(found > 0).alias("known"),
            (F.sum(mixed) / math.log(10)).alias("mixed"),
        )
    )
    return scored.join(rare, F.col("row.number") == rare["number"], "left").select(
        *[F.col(f"row.{c}").alias(c) for c in keep],
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("mixed", F.lit(0.0))).alias("score"),
    )
