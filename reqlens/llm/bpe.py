"""Byte-pair encoding and decoding of documents with an existing byte-level vocabulary.

Merges never cross words, so each distinct word is encoded once for the whole corpus. Texts become lists of word
numbers, in blocks that each have their own list of distinct words and are stored as one compressed row. The words of
all blocks are dealt out by their hash, so that equal ones meet in one task; their ids then go back to the blocks and
take the places of the numbers.
"""

from __future__ import annotations

import functools
import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from reqlens.llm.storage import saved_in_buckets

#: The split into words that byte-level vocabularies are made for.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text in a block, and compressed words that are encoded in one group.
BLOCK_CHARS = 24_000_000
GROUP_BYTES = 1_500_000
#: Words of a block whose ids are put in place together.
WORDS_AT_ONCE = 1_000_000


class _Numbers(dict[str, int]):
    """Numbers words from 0 in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2^31, compressed: the lowest bytes of all, then the next ones, which are mostly zero."""
    return zstandard.compress(numbers.astype("<i4").view("u1").reshape(-1, 4).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), "u1").reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def _ends(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs ends, after a leading 0."""
    ends = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    return ends


def _packed_words(words: pa.StringArray) -> tuple[bytes, bytes]:
    """The lengths of all words, and the words one after the other."""
    words = pa.concat_arrays([words])
    ends = np.frombuffer(words.buffers()[1], "<i4")[words.offset:words.offset + len(words) + 1]
    return _packed(np.diff(ends)), zstandard.compress(words.buffers()[2][int(ends[0]):int(ends[-1])].to_pybytes())


def _unpacked_words(lengths: bytes, words: bytes) -> pa.StringArray:
    ends = _ends(_unpacked(lengths)).astype("<i4")
    return pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(zstandard.decompress(words)))


def _gathered(values: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The runs of ``values`` numbered ``wanted``, one after the other; run i is ``sizes[i]`` long."""
    found = np.empty(sizes[wanted].sum(dtype=np.int64), values.dtype)
    starts, filled = _ends(sizes)[:-1], 0
    for at in range(0, len(wanted), WORDS_AT_ONCE):
        some = wanted[at:at + WORDS_AT_ONCE]
        ends = _ends(sizes[some])
        found[filled:filled + ends[-1]] = values[np.arange(ends[-1]) + np.repeat(starts[some] - ends[:-1], sizes[some])]
        filled += ends[-1]
    return found


@functools.lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str) -> Tokenizer:
    """The tokenizer without truncation and padding. A process keeps it, as the library doesn't give back all its memory."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_texts(docs: DataFrame, special: list[str], text_col: str = "text") -> DataFrame:
    """Texts as word numbers, a row per block of documents.

    A row has ``docs`` (the other columns of its documents), ``n_words`` of each, the ``numbers`` of all their words,
    and the distinct words as ``lengths`` and ``words``, all packed. The strings in ``special`` are words of their own.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"),
                       F.col(text_col).cast("string").alias("text"))
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")" if special else "(?!)()")
    names = ["block", "docs", "n_words", "numbers", "lengths", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(WORDS).findall
        block = TaskContext.get().partitionId() << 32
        number, chars, found, kept = _Numbers(), 0, [], []

        def finished() -> pa.RecordBatch:
            members = pa.concat_arrays(kept)
            packed = [_packed(np.array([len(f) for f in found])), _packed(np.concatenate(found)),
                      *_packed_words(pa.array(list(number), pa.string()))]
            return pa.RecordBatch.from_arrays(
                [pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(members)], pa.int32()), members),
                 *[pa.array([p], pa.binary()) for p in packed]], names)

        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column(1), 1):
                pieces = cut.split(text.as_py() or "")
                words = split(pieces[0])
                for i in range(1, len(pieces), 2):
                    words += [pieces[i], *split(pieces[i + 1])]
                found.append(np.fromiter(map(number.__getitem__, words), "<i4", len(words)))
                chars += sum(map(len, pieces))
                if chars >= BLOCK_CHARS or at == len(batch):
                    kept.append(batch.column(0).take(pa.array(range(start, at))))  # a copy, which lets go of the texts
                    start = at
                if chars >= BLOCK_CHARS:
                    yield finished()
                    number, chars, found, kept, block = _Numbers(), 0, [], [], block + 1
        if found:
            yield finished()

    binary = [T.StructField(name, T.BinaryType()) for name in names[2:]]
    return rows.mapInArrow(run, T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(rows.schema["doc"].dataType)), *binary]))


def _dealt_out(blocks: DataFrame, groups: int) -> DataFrame:
    """The words of each block by the group that their hash names, with the steps between their numbers in the block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, lengths, words in zip(*(c.to_pylist() for c in batch.columns)):
                words = _unpacked_words(lengths, words)
                group = np.array([zlib.crc32(w.encode()) % groups for w in words.to_pylist()], np.int64)
                order = np.argsort(group, kind="stable")
                for numbers in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                    if len(numbers):
                        packed = _packed(np.diff(numbers, prepend=0)), *_packed_words(words.take(pa.array(numbers)))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([int(group[numbers[0]])]), pa.array([block]), *[pa.array([p], pa.binary()) for p in packed]],
                            ["group", "block", "steps", "lengths", "words"])

    return blocks.select("block", "lengths", "words").mapInArrow(
        run, "group long, block long, steps binary, lengths binary, words binary")


def _word_ids(dealt: DataFrame, tokenizer_json: str) -> DataFrame:
    """The ids of the words of each block, as packed ``sizes`` and ``ids``; a distinct word is encoded in one group only."""
    shared = dealt.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(group: pa.Table) -> pa.Table:
        rows = [_unpacked_words(*row) for row in zip(group["lengths"].to_pylist(), group["words"].to_pylist())]
        ends = np.cumsum([len(r) for r in rows])
        coded = pa.concat_arrays(rows).dictionary_encode()
        tokenizer = _tokenizer(shared.value)
        sizes, parts = [], []
        for at in range(0, len(coded.dictionary), 10_000):
            for found in tokenizer.encode_batch_fast(coded.dictionary[at:at + 10_000].to_pylist(), add_special_tokens=False):
                ids = found.ids
                sizes.append(len(ids))
                parts += ids
        sizes, ids = np.array(sizes, "<i4"), np.array(parts, "<i4")
        of_row = np.split(coded.indices.to_numpy(), ends[:-1])
        return pa.table({"block": group["block"], "steps": group["steps"],
                         "sizes": pa.array([_packed(sizes[r]) for r in of_row], pa.binary()),
                         "ids": pa.array([_packed(_gathered(ids, sizes, r)) for r in of_row], pa.binary())})

    return dealt.groupBy("group").applyInArrow(encode, "block long, steps binary, sizes binary, ids binary")


def encode(docs: DataFrame, tokenizer_json: str, text_col: str = "text", ids_name: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each whole text, an array of integers, in place of the text.

    ``tokenizer_json`` is the content of a tokenizer file with a byte-level BPE vocabulary. Its special tokens
    are recognised in the text but never added. Null and empty texts have no ids, and repeated rows stay. An empty table
    gives an empty result; a column that is already called ``ids_name`` is replaced. ``docs`` needs a column beside the text.
    """
    docs = docs.drop(ids_name) if ids_name != text_col else docs
    special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
    blocks = saved_in_buckets(split_texts(docs, special, text_col), "split-texts", "block")
    stored = blocks.agg(F.sum(F.length("words").cast("long"))).first()[0] or 0
    coded = _word_ids(_dealt_out(blocks, -(-stored // GROUP_BYTES) or 1), tokenizer_json)

    def assemble(block: pa.Table, words: pa.Table) -> pa.Table:
        nothing = np.zeros(0, "<i4")
        numbers = np.concatenate([nothing, *(np.cumsum(_unpacked(s)) for s in words["steps"].to_pylist())])
        sizes, ids = (np.concatenate([nothing, *map(_unpacked, words[c].to_pylist())]) for c in ("sizes", "ids"))
        order = np.argsort(numbers)  # the words' ids in the order of their numbers
        ids, sizes = _gathered(ids, sizes, order), sizes[order]
        n_words, wanted = (_unpacked(block[c][0].as_py()) for c in ("n_words", "numbers"))
        ends = _ends(sizes[wanted])[_ends(n_words)]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_gathered(ids, sizes, wanted)))
        return pa.table({"doc": block["docs"].combine_chunks().flatten(), "ids": lists})

    doc = blocks.schema["docs"].dataType.elementType
    schema = T.StructType([T.StructField("doc", doc), T.StructField("ids", T.ArrayType(T.IntegerType()))])
    texts = blocks.select("block", "docs", "n_words", "numbers")
    joined = texts.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(assemble, schema)
    return joined.select("doc.*", F.col("ids").alias(ids_name))


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes of each id. A vocabulary spells bytes as characters: printable ones of Latin-1 as
    themselves, the others as the characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
    found = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        known = all(c in byte_of for c in piece)
        found[i] = bytes(byte_of[c] for c in piece) if known else piece.encode()
    return found


def decode(docs: DataFrame, tokenizer_json: str, ids_col: str = "token_ids", text_name: str = "decoded") -> DataFrame:
    """``docs`` with the text of each list of ids in a further column.

    An id is the place of its piece in the vocabulary, so each id is joined to its piece by that place. A null list gives an
    empty text; bytes that are no UTF-8 become U+FFFD.

    A task lists the pieces, and the query reads them as a scalar subquery. As a constant they would stand in each text
    that Spark makes of the plan, which takes the driver tens of MB.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            found = pa.array([[p.hex() for p in pieces(shared.value)]], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([found], ["pieces"])

    table = f"_pieces_of_{text_name}"
    vocabulary = docs.sparkSession.range(0, 1, 1, 1).mapInArrow(listed, "pieces array<string>")
    spelled = F.array_join(F.transform(ids_col, lambda i: F.get(F.col(f"`{table}`"), i)), "")
    decoded = F.coalesce(F.make_valid_utf8(F.unhex(spelled).cast("string")), F.lit(""))
    return docs.withColumn(table, vocabulary.scalar()).withColumn(text_name, decoded).drop(table)
