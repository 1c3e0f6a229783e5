"""Byte-level BPE encoding and decoding.

The merge ranks of a vocabulary are compiled, as texts ask for it, into a
deterministic finite-state transducer. It reads a word's bytes once from left
to right. A state holds the encodings of all prefixes that a longer token
could still start from; a token is written as soon as all of them agree on it,
so lookahead never exceeds the longest token. Decoding joins the tokens' bytes
and feeds them to an incremental UTF-8 decoder.

Encodings equal those of repeatedly merging the adjacent pair of lowest rank:
an encoding is the right one exactly if each pair of neighbouring tokens is
what the merges make of the pair's own bytes.
"""

from __future__ import annotations

import base64
import codecs
import gc
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType

from impcast.llm.text import read_documents

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Texts are split by this pattern and each match is encoded by itself.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

_DOUBLE_SPACE = re.compile(r"\s\s")

#: States, and words with known encodings, that a worker keeps before it starts anew.
MOST_STATES = 100_000
MOST_WORDS = 300_000

#: Rows of one output batch, which bounds the memory of its token lists.
BATCH_ROWS = 500

_START = -1


class Transducer:
    """Encodes single words; its states and arcs are built when first needed."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.made_of: dict[int, tuple[int, int] | None] = {}
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][byte]
            self.token_at[node] = rank
        self._forget()

    def _forget(self) -> None:
        # Each state: (trie node of the bytes since a prefix, the prefix's last token,
        # its tokens not written yet), for all prefixes that matter; the whole text read is last.
        self.states = [((0, _START, ()),)]
        self.numbers = {self.states[0]: 0}
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}

    def merge(self, word: bytes, below: int = 1 << 60) -> list[int]:
        """The definition: merge the adjacent pair of lowest rank until none is below the limit."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[x] for x in parts]

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes a token; None for a single byte or one that no merge makes."""
        if token not in self.made_of:
            data = self.bytes_of[token]
            parts = self.merge(data, below=token) if len(data) > 1 else []
            self.made_of[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.made_of[token]

    def may_follow(self, last: int, token: int) -> bool:
        """Whether the merges leave two tokens as they are when they stand side by side.

        Undo the merges inside both, latest first. If the parts that then touch
        would have merged before the merge just undone, the tokens can't stand.
        Of merges with equal rank the left one comes first.
        """
        known = self.pairs.get((last, token))
        if known is not None:
            return known
        known = (len(self.bytes_of[token]) == 1 or self._halves(token) is not None)
        left, right, until = last, token, 1 << 60
        while known and last != _START:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], 1 << 60) < until:
                known = False
                break
            of_left, of_right = self._halves(left), self._halves(right)
            if of_left and (not of_right or left > right):
                until, left = left, of_left[1]
            elif of_right:
                until, right = right + 1, of_right[0]
            else:
                break
        self.pairs[last, token] = known
        return known

    def _arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        going, whole, pairs = [], None, self.pairs
        for node, last, unwritten in self.states[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            token = self.token_at[node]
            if whole is None and token is not None:
                fits = pairs.get((last, token))
                if self.may_follow(last, token) if fits is None else fits:
                    whole = (0, token, (*unwritten, token))
            if self.children[node]:
                going.append((node, last, unwritten))
        agreed = whole[2]
        for _, _, unwritten in going:
            while agreed != unwritten[: len(agreed)]:
                agreed = agreed[:-1]
        going.append(whole)
        if agreed:
            going = [(node, last, unwritten[len(agreed) :]) for node, last, unwritten in going]
        live = tuple(going)
        number = self.numbers.setdefault(live, len(self.states))
        if number == len(self.states):
            self.states.append(live)
        arc = self.arcs[state << 8 | byte] = (number, agreed)
        return arc

    def encode(self, word: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(word)
        if whole is not None:
            return (whole,)
        if len(self.states) > MOST_STATES:
            self._forget()
        state, written = 0, []
        for byte in word:
            state, tokens = self.arcs.get(state << 8 | byte) or self._arc(state, byte)
            written += tokens
        return (*written, *self.states[state][-1][2])


class _Words(dict):
    """Encodings of the words met so far."""

    def __init__(self, transducer: Transducer):
        super().__init__()
        self.transducer = transducer

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) > MOST_WORDS:
            self.clear()
        found = self.transducer.encode(word.encode())
        if len(word) < 100:
            self[word] = found
        return found


class _Spaced(dict):
    """Encodings of what has stood between two spaces so far, the first space included."""

    def __init__(self, words: _Words):
        super().__init__()
        self.words = words

    def __missing__(self, part: str) -> tuple[int, ...]:
        if len(self) > MOST_WORDS:
            self.clear()
        found = tuple(chain.from_iterable(map(self.words.__getitem__, SPLIT.findall(f" {part}"))))
        if len(part) < 30:
            self[part] = found
        return found


class Codec:
    """Encodes and decodes whole texts by one vocabulary."""

    def __init__(self, vocabulary: bytes):
        rows = (line.split() for line in vocabulary.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.words = _Words(Transducer(ranks))
        self.spaced = _Spaced(self.words)
        self.bytes_of = self.words.transducer.bytes_of

    def encode(self, text: str) -> list[int]:
        # Where white space stands singly, what follows a space is encoded the same anywhere.
        if _DOUBLE_SPACE.search(text):
            return list(chain.from_iterable(map(self.words.__getitem__, SPLIT.findall(text))))
        first, *rest = text.split(" ")
        return [*chain.from_iterable(map(self.words.__getitem__, SPLIT.findall(first))),
                *chain.from_iterable(map(self.spaced.__getitem__, rest))]

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, parts: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a stream of token lists. A character that is cut between two
        lists comes with the later one; bytes that are no UTF-8 become U+FFFD."""
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in parts:
            yield characters.decode(self.decode_bytes(ids))
        yield characters.decode(b"", True)


@lru_cache(2)
def codec(vocabulary: bytes) -> Codec:
    """One codec for each vocabulary and Python worker; later tasks reuse its states."""
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> bytes:
    """Contents of a rank file, under 1 MB, which travel with the tasks.

    ``path`` defaults to the multilingual vocabulary in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def _encode(
    batches: Iterator[pa.RecordBatch], vocabulary: bytes, name: str, exact: str | None
) -> Iterator[pa.RecordBatch]:
    own = codec(vocabulary)
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            part = batch.slice(at, BATCH_ROWS)
            found, same = [], []
            gc.disable()  # many small tuples stay and none form cycles
            for text in part["text"].to_pylist():
                ids = own.encode(text or "")
                found.append(np.array(ids, np.int32))
                if exact:
                    same.append("".join(own.decode([ids])) == (text or ""))
            gc.enable()
            offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
            part = part.append_column(name, pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found))))
            yield part.append_column(exact, pa.array(same, pa.bool_())) if exact else part


def encode_texts(docs: DataFrame, vocabulary: bytes, name: str = "ids", exact: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each ``text`` as a further column; a null text has none.

    Columns that are already called so are replaced.

    With ``exact``, a column of that name tells whether the ids decode to the
    very text. It is found in the same pass, so that a task needs one Python
    worker with one set of states, not two.
    """
    docs = docs.drop(name, *filter(None, [exact]))
    schema = StructType([*docs.schema.fields, StructField(name, ArrayType(IntegerType()))])
    if exact:
        schema = schema.add(exact, BooleanType())
    return docs.mapInArrow(partial(_encode, vocabulary=vocabulary, name=name, exact=exact), schema)


def _decode(batches: Iterator[pa.RecordBatch], vocabulary: bytes, ids: str, name: str) -> Iterator[pa.RecordBatch]:
    decode = codec(vocabulary).decode
    for batch in batches:
        texts = ["".join(decode([x])) for x in _lists(batch[ids])]
        yield batch.append_column(name, pa.array(texts, pa.string()))


def _lists(column: pa.ListArray) -> Iterator[list[int]]:
    for at in range(len(column)):
        item = column[at].values
        yield [] if item is None else item.to_numpy(zero_copy_only=False).tolist()


def decode_ids(docs: DataFrame, vocabulary: bytes, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of token ids as a further column; null lists are empty.

    A column that is already called so is replaced.
    """
    docs = docs.drop(name)
    schema = StructType([*docs.schema.fields, StructField(name, StringType())])
    return docs.mapInArrow(partial(_decode, vocabulary=vocabulary, ids=ids, name=name), schema)


def _digests(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    own = codec(vocabulary)
    decimal = {rank: str(rank) for rank in own.bytes_of}.__getitem__
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    for batch in batches:
        counts, of_ids, of_bytes = [], [], []
        gc.disable()  # many small tuples stay and none form cycles
        for text in batch["text"]:
            ids = own.encode(text.as_py() or "")
            counts.append(len(ids))
            of_ids.append(sha256(",".join(map(decimal, ids)).encode()))
            of_bytes.append(sha256(own.decode_bytes(ids)))
        gc.enable()
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, number of tokens, and digests of the ids and of the bytes decoded from them."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        partial(_digests, vocabulary=vocabulary),
        f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests that show ids and round trip to be right."""
    return token_digests(read_documents(spark, folder).select("doc_id", "text"), read_vocabulary())
