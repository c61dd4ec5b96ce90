"""Phrase mining: word sequences that stand together more often than their parts stand apart.

Phrases are counted with weighted acyclic automata: a path from the root spells up to four words,
and its weight tells how often they occur.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.functions import arrow_udf

from pricelens.llm.simhash import LOWER_BYTES
from pricelens.llm.text import blocks
from pricelens.session import materialize

LONGEST = 4
SHARD_CHARS = 8_000_000
RANGE_WORDS = 2_000_000
SAMPLED_TEXTS = 1 / 16
SAMPLED_PER_RANGE = 32
# What a byte is to a text: 0 part of a word, 1 a blank, 2 the end of a piece.
ROLES = np.zeros(256, np.uint8)
ROLES[list(b" \t")] = 1
ROLES[list(b".,;:!?\n\x0b\x0c\r")] = 2
Cuts = dict[str, list[tuple[bytes, ...]]]


def _new_states(paths: np.ndarray) -> np.ndarray:
    """For sorted paths: whether a path leaves the one before it at this depth or earlier."""
    new = np.ones(paths.shape, bool)
    new[1:] = np.logical_or.accumulate(paths[1:] != paths[:-1], axis=1)
    return new


def _sorted_sums(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct paths in order, with the sum of their weights."""
    pairs = paths[:, ::2].astype(np.int64) << 32 | paths[:, 1::2]
    order = np.lexsort(pairs.T[::-1])
    paths = paths[order]
    first = np.flatnonzero(_new_states(paths)[:, -1])
    return paths[first], np.add.reduceat(weights[order], first) if len(first) else weights


@dataclass
class CountTransducer:
    """A weighted acyclic automaton over words.

    `words` is the sorted alphabet; labels are places in it from 1, and 0 ends a phrase early, so
    all paths are equally long. `labels[d]` has the label of every arc at depth d, `fans[d]` how
    many arcs leave each state there, and `weights` the weight of every path.
    """

    words: pa.Array
    labels: list[np.ndarray]
    fans: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def build(cls, words: pa.Array, paths: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """Build from sorted distinct paths; words that none of them uses are left out."""
        used = np.zeros(len(words) + 1, bool)
        used[paths] = True
        used[0] = False
        renumbered = np.cumsum(used, dtype=np.int32) * used
        new = _new_states(paths)
        starts = [np.zeros(1, np.int64), *(np.flatnonzero(n) for n in new.T[:-1])]
        return cls(words.take(pa.array(np.flatnonzero(used) - 1)), [renumbered[paths[n, d]] for d, n in enumerate(new.T)],
                   [np.add.reduceat(n, s, dtype=np.int32) for n, s in zip(new.T, starts)], weights)

    def below(self, values: np.ndarray) -> list[np.ndarray]:
        """Sums of the paths' values by prefix: one array for each depth, the root's last."""
        sums = [values]
        for fan in self.fans[::-1]:
            sums.append(np.add.reduceat(sums[-1], np.cumsum(fan) - fan))
        return sums

    def paths(self) -> np.ndarray:
        ends = self.below(np.ones(len(self.weights), np.int64))
        return np.stack([np.repeat(a, n) for a, n in zip(self.labels, ends[len(self.labels) - 1::-1])], axis=1)

    def compose(self, phrases: list[list[str]]) -> np.ndarray:
        """The weight of each phrase, 0 for those that the automaton doesn't accept."""
        place = pc.index_in(pa.array([w for p in phrases for w in p], pa.string()).cast(pa.binary()), self.words)
        flat = pc.fill_null(place, -2).to_numpy() + 1
        sizes = np.array([len(p) for p in phrases], np.int64)
        given = np.zeros((len(phrases), len(self.labels)), np.int64)
        given[np.arange(given.shape[1]) < sizes[:, None]] = flat
        state, found = np.zeros(len(phrases), np.int64), np.ones(len(phrases), bool)
        for labels, fan, label in zip(self.labels, self.fans, given.T):
            arcs = np.repeat(np.arange(len(fan)), fan) << 32 | labels
            wanted = state << 32 | np.maximum(label, 0)
            state = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            found &= (arcs[state] == wanted) & (label >= 0)
        return np.where(found, self.weights[state], 0)

    def to_row(self) -> dict:
        arrays = {f"labels{d}": a for d, a in enumerate(self.labels)} | {f"fans{d}": a for d, a in enumerate(self.fans)}
        return {"words": b" ".join(self.words.to_pylist()), "weights": self.weights.tobytes(),
                **{name: a.tobytes() for name, a in arrays.items()}}

    @classmethod
    def from_row(cls, row: dict) -> CountTransducer:
        ints = lambda name: [np.frombuffer(row[f"{name}{d}"], np.int32) for d in range(LONGEST)]
        return cls(pa.array(row["words"].split(b" "), pa.binary()), ints("labels"), ints("fans"), np.frombuffer(row["weights"], np.int64))


SHARD = "words binary, weights binary, " + ", ".join(f"{name}{d} binary" for name in ("labels", "fans") for d in range(LONGEST))


def union(parts: list[CountTransducer]) -> CountTransducer:
    """One automaton that accepts what any of the parts does, with the sums of their weights."""
    words = pc.unique(pa.concat_arrays([p.words for p in parts]))
    words = words.take(pc.sort_indices(words))
    place = [np.concatenate([[0], pc.index_in(p.words, words).to_numpy() + 1]).astype(np.int32) for p in parts]
    return CountTransducer.build(words, *_sorted_sums(
        np.concatenate([to[p.paths()] for to, p in zip(place, parts)]), np.concatenate([p.weights for p in parts])))


def _windows(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The sorted words of some texts, and for each place the words from there on: four, or
    fewer where the piece ends (0)."""
    raw = np.frombuffer(("\n".join(texts) + "\n").encode("utf-8", "surrogatepass").translate(LOWER_BYTES), np.uint8)
    role = ROLES[raw]
    inside = role == 0
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0))
    starts, sizes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    sizes = sizes - starts
    piece = np.cumsum(role == 2, dtype=np.int32)[starts]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(raw[inside])]).dictionary_encode()
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(1, len(order) + 1)
    windows = np.zeros((len(starts), LONGEST), np.int32)
    windows[:, 0] = rank[coded.indices.to_numpy()]
    for d in range(1, LONGEST):
        windows[:-d, d] = np.where(piece[d:] == piece[:-d], windows[d:, 0], 0)
    return coded.dictionary.take(pa.array(order)), windows


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Words and windows of the batches' texts, language by language in bounded blocks."""
    for b in batches:
        for lang in pc.unique(b["lang"]).to_pylist():
            for texts in blocks(b["text"].filter(pc.equal(b["lang"], lang)).to_pylist(), SHARD_CHARS):
                words, windows = _windows(texts)
                if len(windows):
                    yield lang, words, windows


def range_cuts(texts: DataFrame) -> Cuts:
    """For each language, the phrases at which the ranges of the count begin after the first.

    They come from a sample of the texts, so that a range has about RANGE_WORDS words, and only
    decide which task counts what. One phrase per range reaches Spark's driver after sorting.
    """
    step = int(RANGE_WORDS * SAMPLED_TEXTS / SAMPLED_PER_RANGE)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        skip = step // 2
        for lang, words, windows in _by_language(batches):
            drawn = windows[skip::step]
            skip = (skip - len(windows)) % step
            phrases = [b" ".join(words[int(i) - 1].as_py() for i in w if i) for w in drawn]
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(phrases), pa.string()), "phrase": pa.array(phrases, pa.binary())})

    drawn = texts.sample(SAMPLED_TEXTS, seed=3).mapInArrow(draw, "lang string, phrase binary").toArrow()
    cuts = {}
    for lang in pc.unique(drawn["lang"]).to_pylist():
        phrases = sorted(tuple(p.split(b" ")) for p in drawn["phrase"].filter(pc.equal(drawn["lang"], lang)).to_pylist())
        cuts[lang] = sorted(set(phrases[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]))
    return cuts


def _split(words: pa.Array, paths: np.ndarray, cuts: list[tuple[bytes, ...]]) -> list[int]:
    """Where the ranges begin in sorted paths. A cut's words may be missing from the alphabet."""
    alphabet = words.to_pylist() if cuts else []
    ends = []
    for cut in cuts:
        at = [bisect_left(alphabet, w) for w in cut]
        label = tuple(i + 1 if i < len(alphabet) and alphabet[i] == w else i + 0.5 for i, w in zip(at, cut))
        ends.append(bisect_left(range(len(paths)), label, key=lambda i: tuple(paths[i].tolist())))
    return [0, *ends, len(paths)]


def count_phrases(spark: SparkSession, docs: DataFrame, least: int, cuts: Cuts) -> DataFrame:
    """lang, phrase (space-joined), words and n of every phrase of up to four words that occurs at
    least `least` times, and for each language an empty phrase with the number of all its words.

    Every task turns blocks of texts into automata, cut into ranges; those of one range are united
    in one task. A phrase's count is the weight of all paths that begin with it. Ranges cut some
    phrases' paths in two, so those at their borders are passed on whatever they weigh.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, windows in _by_language(batches):
            paths, weights = _sorted_sums(windows, np.ones(len(windows), np.int64))
            ends = _split(words, paths, cuts.get(lang, []))
            for i, (a, b) in enumerate(zip(ends, ends[1:])):
                if a < b:
                    shard = CountTransducer.build(words, paths[a:b], weights[a:b]).to_row()
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "range": i, **shard}], pa.schema(
                        [("lang", pa.string()), ("range", pa.int32()), *((name, pa.binary()) for name in shard)]))

    def count(table: pa.Table) -> pa.Table:
        whole = union([CountTransducer.from_row(r) for r in table.to_pylist()])
        paths = whole.paths()
        new = _new_states(paths)
        found = [pa.table({"phrase": pa.array([""], pa.string()), "words": pa.array([0], pa.int32()), "n": [int(whole.weights.sum())]})]
        for d, n in zip(range(LONGEST, 0, -1), whole.below(whole.weights)):
            prefixes = paths[new[:, d - 1], :d]
            kept = n >= least
            kept[[0, -1]] = True
            kept &= prefixes[:, -1] > 0
            columns = [whole.words.take(pa.array(c - 1)).cast(pa.string()) for c in prefixes[kept].T]
            found.append(pa.table({"phrase": pc.binary_join_element_wise(*columns, " "), "words": pa.array(np.full(kept.sum(), d, np.int32)),
                                   "n": n[kept]}))
        all_found = pa.concat_tables(found)
        return all_found.add_column(0, "lang", pa.repeat(table["lang"][0], len(all_found)))

    ranges = docs.mapInArrow(shards, f"lang string, range int, {SHARD}").groupBy("lang", "range")
    return materialize(ranges.applyInArrow(count, "lang string, phrase string, words int, n long")
                       .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
                       .where((F.col("n") >= least) | (F.col("words") == 0)), spark, "phrase-counts")


def look_up(counts: DataFrame, parts: DataFrame, cuts: Cuts) -> DataFrame:
    """lang, phrase and n of the phrases in `parts`, which must be distinct; 0 if not in `counts`.

    Range by range, the counts become an automaton again, which is composed with the phrases.
    """
    @arrow_udf("int")
    def range_of(langs: pa.Array, phrases: pa.Array) -> pa.Array:
        return pa.array([bisect_right(cuts.get(lang, []), tuple(p.encode("utf-8", "surrogatepass").split(b" ")))
                         for lang, p in zip(langs.to_pylist(), phrases.to_pylist())], pa.int32())

    def compose(given: pa.Table, wanted: pa.Table) -> pa.Table:
        n = np.zeros(len(wanted), np.int64)
        if len(given) and len(wanted):
            split = [p.encode("utf-8", "surrogatepass").split(b" ") for p in given["phrase"].to_pylist()]
            alphabet = sorted({w for p in split for w in p})
            label = {w: i + 1 for i, w in enumerate(alphabet)}
            paths = np.array([[*map(label.get, p), *[0] * (LONGEST - len(p))] for p in split], np.int32)
            known = CountTransducer.build(pa.array(alphabet, pa.binary()), *_sorted_sums(paths, given["n"].to_numpy()))
            n = known.compose([p.split(" ") for p in wanted["phrase"].to_pylist()])
        return pa.table({"lang": wanted["lang"], "phrase": wanted["phrase"], "n": n})

    ranged = [t.withColumn("range", range_of("lang", "phrase")).groupBy("lang", "range") for t in (counts, parts)]
    return ranged[0].cogroup(ranged[1]).applyInArrow(compose, "lang string, phrase string, n long")


def _phrase(words: F.Column, start: F.Column | int, size: F.Column | int) -> F.Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 30, most: int = 2_000) -> DataFrame:
    """The `most` best phrases of two to four words in each language, of those that occur `least` times.

    Reads text and lang; a null text is empty, a null language is `und`. A-Z is lower-cased, words
    end at blanks, and no phrase crosses `.,;:!?` or a line's end. Columns: lang, rank (from 1),
    phrase, a (its count), l and r (the counts of its two parts), n (all words of the language)
    and score, floor(2000000 * a / (l + r)). Of the ways to cut a phrase in two the one with the
    lowest score counts, then the one with the shorter first part. Phrases that mostly occur
    inside one longer phrase (80 % or more) are left out. Ties in score go to the larger count,
    then by phrase. Texts without words and empty tables give no rows.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    cuts = range_cuts(texts)
    counts = count_phrases(spark, texts, least, cuts)
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("words") - size + 1), lambda start: _phrase(F.col("w"), start, size))))
    longer = (found.where("words > 2").select("lang", F.col("a").alias("longer"), F.explode_outer(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    own = materialize(found.join(longer, ["lang", "phrase"], "left").where("longer is null or 5 * longer < 4 * a"), spark, "phrases")
    halves = own.select("lang", "phrase", "a", "words", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _phrase(F.col("w"), 1, F.col("k")).alias("first"),
        _phrase(F.col("w"), F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    parts = halves.select("lang", F.explode_outer(F.array("first", "rest")).alias("phrase")).distinct()
    weighed = materialize(look_up(counts.where("words > 0").select("lang", "phrase", "n"), parts, cuts), spark, "phrase-parts")
    side = lambda part, n: weighed.select("lang", F.col("phrase").alias(part), F.col("n").alias(n))
    # Exact beyond 64 bits.
    score = F.expr("cast(a as decimal(38, 0)) * 2000000 div (l + r)")
    scored = (halves.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(counts.where("words = 0").select("lang", "n"), "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
