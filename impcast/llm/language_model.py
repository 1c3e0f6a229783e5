"""Score texts with a word n-gram model held as a weighted backoff automaton.

States are the contexts of the training texts: single words, and pairs of words
that something frequent follows. A state has an arc for each word that followed
it there, and a failure arc to the state of its last word alone or from there to
the root, which has an arc for every word and one for unknown words. A text is
read once from left to right: each word takes the arc of the current state or
failure arcs until one state has it, and the weights of all arcs taken add up
to the text's log10 probability. Unknown words share what the known ones cede,
each by how likely its letters follow each other, and none is as likely as a
word seen once.

The automaton grows with the corpus, so no task holds it. Documents are dealt
into shards of bounded size. A shard asks for the counts of the n-grams that it
has itself; these are summed over all shards in buckets by hash, and each shard
builds the part of the automaton that its texts can reach. Triples are asked
for in a second round, and only where both of their pairs are seen often enough.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from impcast.llm.counting import ASK_SCHEMA, answer, ask, pack_keys, take_totals, unpack_keys
from impcast.llm.text import mix, pieces, prefix_sums, read_documents, span_hashes, words

#: Bytes of text that one task scores together.
SHARD_BYTES = 12_000_000

#: Share of an arc's probability that comes from the words seen after its state,
#: and what each known word cedes to unknown ones, in occurrences.
FOLLOWER_SHARE = 0.3
DISCOUNT = 0.5

#: Times that both pairs of a triple must be seen for it to count. Rarer triples
#: are most of all, and tell little that the pairs don't.
PAIR_TIMES = 8

#: Tokens that each of the parallel readers of a shard takes.
_LANE = 256

#: Bytes of text whose letters are looked up at once.
_LETTER_BYTES = 1 << 16
_LETTER_BLOCKS = 8

#: Hash that stands for the end of a text.
_END = np.uint64(0xA0761D6478BD642F)


@dataclass(frozen=True)
class CorpusSize:
    """Tokens and distinct tokens of the training texts, bytes of all texts, and
    the log10 probability of each byte after each other one in training words."""

    tokens: int
    distinct: int
    text_bytes: int
    letters: np.ndarray


def _held_out(doc_ids: pa.Array, folds: int) -> np.ndarray:
    texts = ("" if x is None else str(x) for x in doc_ids.to_pylist())
    return np.fromiter((zlib.crc32(x.encode()) % folds == 0 for x in texts), bool, len(doc_ids))


def _spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each token of a piece; the end of a text is an empty span there."""
    starts, ends, rows = words(data, offsets)
    closing = offsets[1:]
    place = np.searchsorted(rows, np.arange(len(closing)), "right")
    return np.insert(starts, place, closing), np.insert(ends, place, closing), np.insert(rows, place, np.arange(len(closing)))


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token hashes and their rows for pieces of texts; each text ends with _END."""
    for first, data, offsets in pieces(texts):
        starts, ends, rows = _spans(data, offsets)
        yield first, np.where(starts < ends, span_hashes(prefix_sums(data), starts, ends), _END), rows


def _letter_pairs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's pairs of neighbouring bytes, as 256 * first + second, and
    where each token's pairs begin. A space stands before and after each word."""
    sizes = ends - starts
    firsts = np.cumsum(sizes + 1) - sizes - 1
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    second = np.full(len(within) + len(sizes), 32, np.int64)
    second[np.repeat(firsts, sizes) + within] = data[np.repeat(starts, sizes) + within]
    return np.concatenate(([32], second[:-1])) * 256 + second, firsts


def _letter_scores(texts: pa.Array, letters: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log10 probability of the letters of each chosen token."""
    found, at = [np.zeros(0)], 0
    for _, data, offsets in pieces(texts, _LETTER_BYTES):
        starts, ends, _ = _spans(data, offsets)
        own = chosen[at : at + len(starts)]
        at += len(starts)
        if own.any():
            pairs, firsts = _letter_pairs(data, starts[own], ends[own])
            found.append(np.add.reduceat(letters[pairs], firsts))
    return np.concatenate(found)


def _measure(batches: Iterator[pa.RecordBatch], folds: int, buckets: int) -> Iterator[pa.RecordBatch]:
    known, tokens, size, letters = np.zeros(0, np.uint64), 0, 0, np.zeros(1 << 16, np.int64)
    for batch in batches:
        learn = ~_held_out(batch["doc_id"], folds)
        found = [known]
        for first, hashes, rows in _tokens(batch["text"]):
            hashes = hashes[learn[first + rows]]
            tokens += len(hashes)
            found.append(np.unique(hashes))
        known = np.unique(np.concatenate(found))
        for first, data, offsets in pieces(batch["text"], _LETTER_BYTES):
            starts, ends, rows = _spans(data, offsets)
            own = learn[first + rows]
            letters += np.bincount(_letter_pairs(data, starts[own], ends[own])[0], minlength=1 << 16)
        size += batch["text"].nbytes
    numbers, packed = pack_keys(known, buckets)
    # Letter counts have buckets of their own, below 0 and as many for every corpus.
    blocks = [x.tobytes() for x in np.array_split(letters, _LETTER_BLOCKS)]
    none, first_only = [0] * (len(packed) + _LETTER_BLOCKS - 1), lambda x: pa.array([x, *none], pa.int64())
    yield pa.RecordBatch.from_arrays(
        [pa.array([*range(-_LETTER_BLOCKS, 0), *numbers.tolist()], pa.int32()),
         pa.array([b""] * _LETTER_BLOCKS + packed, pa.binary()), first_only(tokens), first_only(size),
         pa.array(blocks + [b""] * len(packed), pa.binary())],
        ["bucket", "keys", "tokens", "size", "letters"],
    )


def _distinct(parts: pa.Table) -> pa.Table:
    n = len(np.unique(np.concatenate([unpack_keys(x) for x in parts["keys"]])))
    sums = [sum(parts[c].to_pylist()) for c in ("tokens", "size")]
    letters = b""
    if parts["bucket"][0].as_py() < 0:
        letters = sum(np.frombuffer(x.as_buffer(), np.int64) for x in parts["letters"]).tobytes()
    return pa.table({"bucket": parts["bucket"][:1], "distinct": [n], "tokens": [sums[0]], "size": [sums[1]], "letters": [letters]})


def corpus_size(docs: DataFrame, folds: int) -> CorpusSize:
    buckets = 16 + docs.count() // 4000
    parts = docs.mapInArrow(
        partial(_measure, folds=folds, buckets=buckets), "bucket int, keys binary, tokens long, size long, letters binary"
    )
    sums = parts.groupBy("bucket").applyInArrow(
        _distinct, "bucket int, distinct long, tokens long, size long, letters binary"
    )
    row = sums.agg(
        F.sum("tokens"), F.sum("distinct"), F.sum("size"), F.sort_array(F.collect_list(F.when(F.col("bucket") < 0, F.struct("bucket", "letters"))))
    ).first()
    letters = np.frombuffer(b"".join(x.letters for x in row[3]) or bytes(8 << 16), np.int64).reshape(256, 256) + 1.0
    return CorpusSize(*(x or 0 for x in row[:3]), np.log10(letters / letters.sum(1, keepdims=True)).ravel())


@dataclass
class _Shard:
    """A shard's texts as one run of tokens, each text closed by an end.

    ``keys`` are the distinct hashes of words and pairs, sorted, with their
    ``counts`` in the shard's training texts. ``word`` and ``pair`` have the place
    among these of each token and of the pair that it ends; ``learn`` marks
    tokens of training texts.
    """

    rows: np.ndarray
    learn: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    end: int


def _count(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, how many of each are in training texts, and each key's place."""
    codes, distinct = pd.factorize(keys)
    # Each of these is as long as the texts or their vocabulary, so none stays longer than needed.
    del keys
    order = np.argsort(distinct)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    distinct = distinct[order]
    del order
    places = ranks[codes]
    del codes, ranks
    return distinct, np.bincount(places[learn], minlength=len(distinct)), places


def _read_shard(docs: pa.Table, folds: int) -> _Shard:
    docs = docs.combine_chunks()
    ids, texts = (docs[c].combine_chunks() if docs.num_rows else pa.array([], docs[c].type) for c in ("doc_id", "text"))
    found = [(first + rows, tokens) for first, tokens, rows in _tokens(texts)]
    rows, tokens = (np.concatenate(x) for x in zip(*found))
    del found
    learn = ~_held_out(ids, folds)[rows]
    # The end of a text is also what stands before the next one.
    pairs = mix(np.concatenate(([_END], tokens[:-1])) * np.uint64(31) + tokens)
    keys, counts, places = _count(np.concatenate((tokens, pairs)), np.concatenate((learn, learn)))
    return _Shard(rows, learn, keys, counts, places[: len(tokens)], places[len(tokens) :], int(np.searchsorted(keys, _END)))


@dataclass
class _Triples:
    """Tokens (``at``) that follow a frequent pair within their text. Those that
    also end a frequent pair (``whole`` of them) end a triple that counts.

    ``keys`` are the distinct hashes of triples and of the pairs before the
    tokens, with their ``counts`` of triples in the shard's training texts.
    """

    at: np.ndarray
    whole: np.ndarray
    keys: np.ndarray
    counts: np.ndarray
    triple: np.ndarray
    context: np.ndarray


def _find_triples(shard: _Shard, totals: np.ndarray, pair_times: int) -> _Triples:
    often = totals[shard.pair] >= pair_times
    at = 1 + np.flatnonzero(often[:-1] & (shard.word[:-1] != shard.end))
    whole = np.flatnonzero(often[at])
    contexts = mix(shard.keys[shard.pair[at - 1]] * np.uint64(37))
    triples = mix(contexts[whole] * np.uint64(31) + shard.keys[shard.word[at[whole]]])
    learn = shard.learn[at]
    keys, counts, places = _count(np.concatenate((triples, contexts)), np.concatenate((learn[whole], learn & often[at])))
    return _Triples(at, whole, keys, counts, places[: len(whole)], places[len(whole) :])


@dataclass
class _Automaton:
    """States and words are places among a shard's keys, the last state is the root.

    ``arcs`` finds an arc by a number made of state and word; each has a
    ``weight`` and the state that it leads ``to``. The root has an arc for every word.
    """

    arcs: pd.Index
    weight: np.ndarray
    to: np.ndarray
    failure: np.ndarray
    root_weight: np.ndarray
    root_to: np.ndarray

    def walk(self, words: np.ndarray) -> np.ndarray:
        """Weight of each token of a run of texts.

        Readers side by side take a stretch each. No state looks back further
        than two words, so they start two words ahead in the root.
        """
        root, lanes = len(self.failure) - 1, -(-len(words) // _LANE)
        padded = np.zeros(lanes * _LANE + 2, words.dtype)
        padded[2 : len(words) + 2] = words
        weights, state = np.zeros((_LANE + 2, lanes)), np.full(lanes, root)
        # What stands before the first reader's stretch is the end of a text.
        padded[:2] = words[-1]
        for step in range(_LANE + 2):
            word = padded[step : step + (lanes - 1) * _LANE + 1 : _LANE]
            after, open_ = self.root_to[word], np.flatnonzero(state != root)
            weight = self.root_weight[word]
            ceded = np.zeros(lanes)
            while len(open_):
                wanted = state[open_] * len(self.failure) + word[open_]
                place = self.arcs.get_indexer(wanted)
                has = place >= 0
                taken, place = open_[has], place[has]
                weight[taken], after[taken] = self.weight[place], self.to[place]
                open_ = open_[~has]
                ceded[open_] += np.log10(1 - FOLLOWER_SHARE)
                state[open_] = self.failure[state[open_]]
                open_ = open_[state[open_] != root]
            weights[step], state = weight + ceded, after
        return weights[2:].T.ravel()[: len(words)]


def _one_of_each(places: np.ndarray, size: int, totals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of n-grams that training texts have, and where one of each stands."""
    at = np.full(size, -1)
    at[places] = np.arange(len(places))
    found = np.flatnonzero((at >= 0) & (totals > 0))
    return found, at[found]


def _build(shard: _Shard, totals: np.ndarray, triples: _Triples, further: np.ndarray, root_weight: np.ndarray) -> _Automaton:
    """The part of the automaton that a shard's texts can reach, from the total counts of its n-grams."""
    root = len(shard.keys)
    # Each distinct pair and triple that training texts have is an arc.
    pair, at = _one_of_each(shard.pair, root, totals)
    word = shard.word[at]
    before = np.where(at > 0, shard.word[at - 1], shard.end)
    share = FOLLOWER_SHARE * totals[pair] / totals[before] + (1 - FOLLOWER_SHARE) * 10 ** root_weight[word]
    root_to = np.where(totals > 0, np.arange(root), root)
    failure = np.full(root + 1, root)

    # A pair that triples begin with is a state; other pairs lead on to the state of their last word.
    leads_to = np.full(root, root)
    leads_to[pair] = root_to[word]
    triple, first = _one_of_each(triples.triple, len(further), further)
    first = triples.whole[first]
    ends, contexts = triples.at[first], triples.context[first]
    states = shard.pair[ends - 1]
    shares = np.zeros(root)
    shares[pair] = share
    longer = FOLLOWER_SHARE * further[triple] / further[contexts] + (1 - FOLLOWER_SHARE) * shares[shard.pair[ends]]
    _, open_ = _one_of_each(triples.context, len(further), further)
    begun = shard.pair[triples.at[open_] - 1]
    leads_to[begun], failure[begun] = begun, shard.word[triples.at[open_] - 1]

    arcs = np.concatenate((before * (root + 1) + word, states * (root + 1) + shard.word[ends]))
    weight = np.log10(np.concatenate((share, longer)))
    to = np.concatenate((leads_to[pair], leads_to[shard.pair[ends]]))
    return _Automaton(pd.Index(arcs), weight, to, failure, root_weight, root_to)


def _root_weights(shard: _Shard, totals: np.ndarray, texts: pa.Array, size: CorpusSize) -> np.ndarray:
    """Log10 probability of each word without any context."""
    weights = np.log10(np.maximum(totals - DISCOUNT, DISCOUNT) / max(1, size.tokens))
    # An unknown word gets x / (1 + x) of the weight of a word seen once, where x is its expected share.
    unknown = totals[shard.word] == 0
    expected = np.log10(max(1, size.distinct)) + _letter_scores(texts, size.letters, unknown)
    weights[shard.word[unknown]] = np.log10(DISCOUNT / max(1, size.tokens)) + expected - np.log10(1 + 10**expected)
    return weights


def _score(
    docs: pa.Table, first: pa.Table, second: pa.Table, folds: int, buckets: int, size: CorpusSize, pair_times: int
) -> pa.Table:
    shard = _read_shard(docs, folds)
    totals = take_totals(shard.keys, shard.counts, first, buckets)
    triples = _find_triples(shard, totals, pair_times)
    further = take_totals(triples.keys, triples.counts, second, buckets)
    root_weight = _root_weights(shard, totals, docs["text"].combine_chunks(), size)
    weights = _build(shard, totals, triples, further, root_weight).walk(shard.word)
    count = totals[shard.word]
    base = np.log10((count + 0.1) / (size.tokens + 0.1 * (size.distinct + 1)))
    per_text = lambda x=None: np.bincount(shard.rows, x, docs.num_rows)
    return pa.table({
        "doc_id": docs["doc_id"], "held_out": _held_out(docs["doc_id"].combine_chunks(), folds),
        "n_tokens": per_text().astype(np.int64), "n_known": per_text(count > 0).astype(np.int64),
        "train_tokens": np.full(docs.num_rows, size.tokens), "base_score": per_text(base), "score": per_text(weights),
    })


def score_texts(docs: DataFrame, folds: int = 10, pair_times: int = PAIR_TIMES) -> DataFrame:
    """Scores of all texts by a model of those that aren't held out.

    A document is held out if the CRC-32 of its id's text is divisible by
    ``folds``. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one
    end), ``n_known`` of them in the training texts, ``train_tokens``,
    ``base_score`` (word frequencies with 0.1 added) and ``score``, both log10
    probabilities. Null texts count as empty and have the end alone, repeated
    rows count as texts of their own, and a text is one task's work however long
    it is. Without training texts every token is unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = corpus_size(docs, folds)
    shards = 1 + size.text_bytes // SHARD_BYTES
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int")).groupBy("shard")
    buckets = 16 + 2 * shards

    def ask_pairs(texts: pa.Table) -> pa.Table:
        shard = _read_shard(texts, folds)
        return ask(texts["shard"][0].as_py(), shard.keys, shard.counts, buckets)

    def ask_triples(texts: pa.Table, answers: pa.Table) -> pa.Table:
        shard = _read_shard(texts, folds)
        triples = _find_triples(shard, take_totals(shard.keys, shard.counts, answers, buckets), pair_times)
        return ask(texts["shard"][0].as_py(), triples.keys, triples.counts, buckets)

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        of_round = [answers.filter(pc.equal(answers["round"], n)) for n in (1, 2)]
        return _score(texts, *of_round, folds, buckets, size, pair_times)

    first = answer(dealt.applyInArrow(ask_pairs, ASK_SCHEMA))
    second = answer(dealt.cogroup(first.groupBy("shard")).applyInArrow(ask_triples, ASK_SCHEMA))
    both = first.withColumn("round", F.lit(1)).unionByName(second.withColumn("round", F.lit(2)))
    return dealt.cogroup(both.groupBy("shard")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by a model of nine tenths of all documents."""
    return score_texts(read_documents(spark, folder))
