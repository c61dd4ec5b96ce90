"""Language-model scores: a log-bilinear model over word classes, trained by noise contrast."""

from __future__ import annotations

import copy
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.simhash import LOWER_BYTES
from pricelens.llm.text import BLANKS, ascii_lower, blocks
from pricelens.session import materialize

END = " "  # no word holds a blank
OWN_CLASSES = 16  # times the square root of the number of distinct words
START_CLASSES = 1_000
FREQUENT = 100_000
CONTEXT = 3
DIMENSIONS = 15  # and a bias: rows of 64 bytes
NOISE = 32
BATCH = 512
LANES = 32
PART_ROWS = 256
BLOCK_CHARS = 4_000_000
SCORED = 2_048  # contexts at a time; their scores fit the processor's cache


def word_counts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """How often each word occurs in the whole texts, and one end per text."""
    words = docs.select(F.explode_outer(F.split(ascii_lower(F.coalesce("text", F.lit(""))), BLANKS)).alias("word")).where("word != ''")
    ends = docs.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(END).alias("word"), "n")
    return materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).unionByName(ends), spark, "word-counts")


def _words(text: str | None) -> list[bytes]:
    return [*(text or "").encode("utf-8", "surrogatepass").translate(LOWER_BYTES).split(), END.encode()]


def _start(word: bytes) -> bytes:
    return word.decode("utf-8", "surrogatepass")[:2].encode("utf-8", "surrogatepass")


class WordClasses:
    """Classes of words: frequent words alone, others by their first two characters, the rest
    together, and one class for the unknown word. The number of words with a class of their own
    grows with the vocabulary.

    `own` and `starts` map words and word starts to classes; `mass[c]` is the sum of n + 0.5
    over the words of class c, so a known word has (n + 0.5) / mass of its class.
    """

    def __init__(self, counts: DataFrame):
        sums = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).first()
        self.tokens, self.types = sums.n or 0, sums.v
        most = int(OWN_CLASSES * self.types**0.5)
        top = counts.where(F.col("word") != END).orderBy(F.desc("n"), "word").limit(max(FREQUENT, most)).toArrow()
        words = [w.encode("utf-8", "surrogatepass") for w in top["word"].to_pylist()]
        n = top["n"].to_numpy()
        end = counts.where(F.col("word") == END).first()
        self.end = min(most, len(words))
        self.own = {w: i for i, w in enumerate(words[:self.end])} | {END.encode(): self.end}
        others = counts.where(F.col("word") != END)
        if self.end:
            last = F.lit(int(n[self.end - 1])), F.lit(words[self.end - 1].decode("utf-8", "surrogatepass"))
            others = others.where((F.col("n") < last[0]) | ((F.col("n") == last[0]) & (F.col("word") > last[1])))
        by_start = others.groupBy(F.substring("word", 1, 2).alias("start")).agg(
            F.sum("n").alias("n"), F.sum(F.col("n") + 0.5).alias("mass"))
        first = by_start.orderBy(F.desc("n"), "start").limit(START_CLASSES).collect()
        total = by_start.agg(F.sum("mass").alias("mass")).first()
        self.starts = {r.start.encode("utf-8", "surrogatepass"): self.end + 1 + i for i, r in enumerate(first)}
        self.rest = self.end + 1 + len(first)
        self.unknown = self.rest + 1
        self.size = self.unknown + 1
        self.mass = np.ones(self.size)
        self.mass[:self.end] = n[:self.end] + 0.5
        self.mass[self.end] = (end.n if end else 0) + 0.5
        self.mass[self.end + 1:self.rest] = [r.mass for r in first]
        self.mass[self.rest] = max((total.mass or 0) - sum(r.mass for r in first), 0.5)
        # A word seen once would be unknown without the text it is in. Of the words that `look_up`
        # can't tell from these, as large a share stands for the unknown word.
        once = counts.where("n = 1").where(F.col("word") != END).count()
        rare = self.tokens - int(n[n > 1].sum()) - (end.n if end else 0)
        self.unseen = once / max(rare, 1)
        self.noise = self.mass.copy()
        self.noise[self.unknown] = once + 0.5
        # The frequent words' places in `counts` and `classes`; a last entry stands for all others.
        frequent = [*words, END.encode()]
        self.frequent = {w: i for i, w in enumerate(frequent)}
        self.counts = np.array([*n.tolist(), end.n if end else 0, 0], np.int64)
        self.classes = np.array([*map(self._class, frequent), 0], np.int64)

    def _class(self, word: bytes) -> int:
        c = self.own.get(word)
        return c if c is not None else self.starts.get(_start(word), self.rest)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count, 0 if it isn't frequent, and its class if it is known."""
        other = len(self.counts) - 1
        at = np.fromiter(map(self.frequent.get, words, repeat(other)), np.int64, len(words))
        classes = self.classes[at]
        for i in np.flatnonzero(at == other).tolist():
            classes[i] = self.starts.get(_start(words[i]), self.rest)
        return self.counts[at], classes


class LogBilinear:
    """Predicts the next word's group of classes, and its class within the group.

    The vectors of the classes before a word, each weighted by its distance, add up to a vector
    whose products with the groups' and classes' vectors give the scores of both levels. All
    parameters are rows of one table: the classes' inputs, the classes' outputs, the groups'
    outputs (both with their bias in the last column) and the weights. `moved` has the squared
    steps of each row so far.
    """

    def __init__(self, noise: np.ndarray):
        self.size = len(noise)
        self.width = max(int(np.ceil(np.sqrt(self.size - 1))), 1)
        # The last class, the unknown word, is a group by itself.
        self.groups = -(-(self.size - 1) // self.width) + 1
        rng = np.random.default_rng(5)
        self.table = rng.normal(0, 0.1, (2 * self.size + self.groups + CONTEXT, DIMENSIONS + 1)).astype(np.float32)
        self.moved = np.ones(len(self.table), np.float32)
        self.noise = [noise, np.bincount(self.group(np.arange(self.size)), noise, self.groups)]
        self.table[self.size:-CONTEXT, -1] = np.log(np.concatenate(self.noise))
        self.table[-CONTEXT:] = 1 / CONTEXT

    def group(self, classes: np.ndarray) -> np.ndarray:
        return np.where(classes == self.size - 1, self.groups - 1, classes // self.width)

    def fit(self, words: np.ndarray, target: np.ndarray, rng: np.random.Generator) -> None:
        """Noise-contrastive estimation: tell true next classes and groups from draws of noise.

        `words` has the classes of texts in order, `target` what to predict at each place, -1 for
        nothing. A batch reads on at LANES places at once and shares its draws, so scores are one
        matrix product; steps shrink with the squares summed up so far (Adagrad).
        """
        wide = -(-len(words) // LANES)
        more = (0, wide * LANES - len(words))
        words, target = np.pad(words, more), np.pad(target, more, constant_values=-1)
        outputs, weights = self.table[self.size:], self.table[-CONTEXT:, :-1]
        sums = [np.cumsum(n) / n.sum() for n in self.noise]
        log_noise = np.log(np.concatenate(self.noise) * NOISE).astype(np.float32)
        for left in range(0, wide, BATCH // LANES):
            n = min(BATCH // LANES, wide - left)
            at = np.arange(LANES)[:, None] * wide + np.arange(left - CONTEXT, left + n)
            before, true = words[at], target[at[:, CONTEXT:]].ravel()
            vectors = self.table.take(before, axis=0)[:, :, :-1]
            near = [slice(CONTEXT - c, CONTEXT - c + n) for c in range(1, CONTEXT + 1)]
            wanted = np.ones((LANES, n, DIMENSIONS + 1), np.float32)
            wanted[:, :, :-1] = sum(vectors[:, s] * w for s, w in zip(near, weights))
            wanted = wanted.reshape(-1, DIMENSIONS + 1)
            drawn = np.concatenate([np.searchsorted(t, rng.random(NOISE)) + f for t, f in zip(sums, (0, self.size))])
            noise = outputs.take(drawn, axis=0)
            noise[:, -1] -= log_noise[drawn]
            down = _sigmoid(wanted @ noise.T)
            down[true < 0] = 0
            back = -(down @ noise)
            rows, slopes = [self.size + drawn], [-(down.T @ wanted)]
            for right in (true, self.size + self.group(true)):
                given = outputs.take(right, axis=0)
                up = _sigmoid(log_noise[right] - np.einsum("nd,nd->n", wanted, given))
                up[true < 0] = 0
                back += up[:, None] * given
                rows.append(self.size + right)
                slopes.append(up[:, None] * wanted)
            back = back[:, :-1].reshape(LANES, n, DIMENSIONS)
            given = np.zeros((*before.shape, DIMENSIONS + 1), np.float32)
            turn = np.zeros((CONTEXT, DIMENSIONS + 1), np.float32)
            for c, s in enumerate(near):
                given[:, s, :-1] += back * weights[c]
                turn[c, :-1] = np.einsum("lnd,lnd->d", back, vectors[:, s])
            rows += [before.ravel(), np.arange(len(self.table) - CONTEXT, len(self.table))]
            self._step(np.concatenate(rows), np.concatenate([*slopes, given.reshape(-1, DIMENSIONS + 1), turn]))

    def _step(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        slope, rows = np.add.reduceat(slopes.take(order, axis=0), first), rows[first]
        self.moved[rows] += np.einsum("nd,nd->n", slope, slope) / DIMENSIONS
        self.table[rows] += 0.1 * slope / np.sqrt(self.moved[rows])[:, None]

    def log10(self, before: np.ndarray, target: np.ndarray, other: int) -> tuple[np.ndarray, np.ndarray]:
        """Normalised log10 probabilities of the target classes, and of group `other`, after each context."""
        wanted = np.ones((len(target), DIMENSIONS + 1), np.float32)
        wanted[:, :-1] = sum((self.table[:self.size, :-1] * w).take(before[:, c], axis=0) for c, w in enumerate(self.table[-CONTEXT:, :-1]))
        of = self.group(target)
        chosen, beside = np.empty(len(target), np.float32), np.empty(len(target), np.float32)
        outputs = self.table[2 * self.size:-CONTEXT].T
        for i in range(0, len(target), SCORED):
            rows = slice(i, i + SCORED)
            scores = wanted[rows] @ outputs
            right, left = scores[np.arange(len(scores)), of[rows]], scores[:, other].copy()
            total = _log_sums(scores)
            chosen[rows], beside[rows] = right - total, left - total
        order = np.argsort(of.astype(np.int32), kind="stable")
        ends = np.cumsum(np.bincount(of, minlength=self.groups))
        for g in range(self.groups - 1):  # the last group has one class
            first = g * self.width
            outputs = self.table[self.size + first:self.size + min(first + self.width, self.size - 1)].T
            for i in range(ends[g - 1] if g else 0, ends[g], SCORED):
                rows = order[i:min(i + SCORED, ends[g])]
                scores = wanted.take(rows, axis=0) @ outputs
                right = scores[np.arange(len(rows)), target[rows] - first]
                chosen[rows] += right - _log_sums(scores)
        return chosen / np.log(10), beside / np.log(10)


def _log_sums(scores: np.ndarray) -> np.ndarray:
    """log(sum(exp(scores))) of each row; overwrites `scores`."""
    top = np.zeros(len(scores), np.float32)
    if scores.max() > 80 or scores.min() < -80:  # exp would leave the range of 32 bits
        top = scores.max(axis=1)
        scores -= top[:, None]
    return np.log(np.exp(scores, out=scores) @ np.ones(scores.shape[1], np.float32)) + top


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)); overwrites `x`."""
    np.exp(-np.clip(x, -30, 30, out=x), out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _contexts(classes: np.ndarray, sizes: np.ndarray, end: int) -> np.ndarray:
    """The classes before each word, nearest first; ends stand before a text's first word."""
    place = np.arange(len(classes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.stack([np.where(place >= c, np.roll(classes, c), end) for c in range(1, CONTEXT + 1)], axis=1)


def _training_words(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """Each text's classes as 32-bit numbers: CONTEXT times -1 for the ends before it, then its
    words and its end. Words that stand for the unknown one as a target have `size` added."""
    @arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        classes, made = shared.value, []
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for text in column.to_pylist():
            n, known = classes.look_up(_words(text))
            unseen = (n <= 1) & (rng.random(len(n)) < classes.unseen)
            made.append(np.concatenate([[-1] * CONTEXT, known + unseen * classes.size]).astype(np.int32).tobytes())
        return pa.array(made, pa.binary())

    return docs.select(encode("text").alias("words"))


def _average(table: pa.Table) -> pa.Table:
    """The mean change of a part's rows, each task weighing as much as its steps on the row."""
    total = change = squares = 0
    for moved, by in zip(table["moved"], table["change"]):
        weight = np.frombuffer(moved.as_py(), np.float32)
        total, squares = total + weight, squares + weight**2
        change = change + weight[:, None] * np.frombuffer(by.as_py(), np.float16).reshape(len(weight), -1)
    total = np.maximum(total, 1e-12)
    return pa.table({"part": table["part"][:1], "moved": [(squares / total).astype(np.float32).tobytes()],
                     "change": [(change / total[:, None]).astype(np.float32).tobytes()]})


def train_model(docs: DataFrame, classes: WordClasses) -> LogBilinear:
    """Fit the model on the whole texts of all documents.

    Each task starts from the same model and reads its own texts once, in small steps; the
    changes are averaged part by part in further tasks, and only the averages come back.
    """
    spark = docs.sparkSession
    texts = materialize(_training_words(docs, spark.sparkContext.broadcast(classes)), spark, "training-words")
    model = LogBilinear(classes.noise / classes.noise.sum())
    end, unknown = classes.end, classes.unknown
    kind = "part int, moved binary, change binary"
    shared = spark.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = shared.value
        own = copy.deepcopy(start)
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for b in batches:
            words = np.frombuffer(b"".join(b["words"].to_pylist()), np.int32)
            known = np.where(words < 0, end, words % own.size)
            own.fit(known, np.where(words < own.size, words, unknown), rng)
        moved, change = own.moved - start.moved, (own.table - start.table).astype(np.float16)
        for part in range(0, len(moved), PART_ROWS):
            rows = slice(part, part + PART_ROWS)
            if moved[rows].any():
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "moved": [moved[rows].tobytes()],
                                                  "change": [change[rows].tobytes()]})

    for r in texts.mapInArrow(learn, kind).groupBy("part").applyInArrow(_average, kind).toArrow().to_pylist():
        moved = np.frombuffer(r["moved"], np.float32)
        rows = slice(r["part"], r["part"] + len(moved))
        model.moved[rows] += moved
        model.table[rows] += np.frombuffer(r["change"], np.float32).reshape(len(moved), -1)
    return model


def score_texts(spark: SparkSession, docs: DataFrame, counts: DataFrame, classes: WordClasses, model: LogBilinear) -> DataFrame:
    """log10 probabilities of whole texts under the model and under plain word frequencies.

    One row per row of `docs`: doc_id, n_tokens (words and one end), n_known (seen in `counts`),
    base_score and score. A null text is an empty one. The words' counts decide both scores:
    those of the most frequent words travel to every task, and the others' are looked up in the
    full table by a join, for which the task has already worked out what the word is worth
    if known and if not. Without any training text, all words are unknown.
    """
    shared = spark.sparkContext.broadcast((classes, model))
    floor = np.log10(classes.tokens + 0.5 * (classes.types + 1))
    kind = ("struct<n_tokens: long, n_known: long, base: double, score: double,"
            " rare: array<struct<word: string, known: float, unknown: float>>>")

    @arrow_udf(kind)
    def score(column: pa.Array) -> pa.Array:
        cls, lbl = shared.value
        log_mass = np.log10(cls.mass)
        heads, rare, ends = [], [], [0]
        for block in blocks(column.to_pylist(), BLOCK_CHARS):
            words = [_words(t) for t in block]
            sizes = np.array([len(w) for w in words], np.int64)
            flat = [w for ws in words for w in ws]
            n, of = cls.look_up(flat)
            known, unknown = lbl.log10(_contexts(of, sizes, cls.end), of, lbl.groups - 1)
            known = known - log_mass[of]
            text = np.repeat(np.arange(len(words)), sizes)
            seen = n > 0
            log_n = np.log10(n + 0.5)
            total = lambda values: np.bincount(text, np.where(seen, values, 0), len(words))
            heads.append(np.stack([sizes, total(1), total(log_n - floor), total(known + log_n)], axis=1))
            at = np.flatnonzero(~seen)
            rare.append(pa.StructArray.from_arrays(
                [pa.array([flat[i].decode("utf-8", "surrogatepass") for i in at], pa.string()),
                 pa.array(known[at].astype(np.float32)), pa.array(unknown[at].astype(np.float32))], ["word", "known", "unknown"]))
            ends += (ends[-1] + np.cumsum(np.bincount(text[at], minlength=len(words)))).tolist()
        head = np.concatenate(heads) if heads else np.zeros((0, 4))
        empty = pa.array([], pa.struct([("word", pa.string()), ("known", pa.float32()), ("unknown", pa.float32())]))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(rare) if rare else empty)
        return pa.StructArray.from_arrays(
            [*(pa.array(head[:, i].astype(np.int64)) for i in (0, 1)), *(pa.array(head[:, i]) for i in (2, 3)), lists],
            ["n_tokens", "n_known", "base", "score", "rare"])

    # The first of a text's rows carries what the task has summed up.
    scored = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", score("text").alias("s"))
              .select("row", "doc_id", "s", F.posexplode_outer("s.rare").alias("pos", "r")))
    first = F.coalesce(F.col("pos"), F.lit(0)) == 0
    head = lambda name: F.when(first, F.col(f"s.{name}")).otherwise(0).alias(name)
    rows = scored.select("row", "doc_id", *map(head, ("n_tokens", "n_known", "base", "score")),
                         F.coalesce("r.word", F.concat(F.lit(END), F.col("row"))).alias("word"), "r.known", "r.unknown")
    met = rows.join(counts.where(F.col("word") != END), "word", "left")
    log_n = F.log10(F.coalesce("n", F.lit(0)) + 0.5)
    is_word = F.col("known").isNotNull()
    value = F.when(~is_word, 0.0).when(F.col("n").isNotNull(), F.col("known") + log_n).otherwise(F.col("unknown"))
    return met.groupBy("row").agg(
        F.any_value("doc_id").alias("doc_id"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(is_word & F.col("n").isNotNull(), 1).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.when(is_word, log_n - F.lit(float(floor))).otherwise(0.0)).alias("base_score"),
        F.sum(F.col("score") + value).alias("score")).drop("row")
