"""Token ids of a corpus in files that can be searched as they are.

Each file is a shard: the documents of one range of ids, their token ids end to end
as a wavelet matrix (see ``wavelet``), compressed as Parquet. From one file one can
read any token, count a token, or list where it occurs, without decoding the rest.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.storage import prepare
from cohortlens.llm.wavelet import Plane, WaveletMatrix, planes_of

# A shard is closed once it holds so many tokens; a document is never divided.
SHARD_TOKENS = 1 << 21
END = 0
# Bytes of text that are encoded together, at most, unless one text is longer.
TEXT_BYTES = 4_000_000
# Characters of the pieces that an encoder remembers from text to text. Beyond that, it forgets those that the last texts did not need.
KNOWN_CHARS = 8_000_000
SHARD = "doc_ids array<long>, doc_tokens array<long>, planes array<struct<zeros:long,bits:binary,ranks:binary>>"
_SHARD = pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
                    ("planes", pa.list_(pa.struct([("zeros", pa.int64()), ("bits", pa.binary()), ("ranks", pa.binary())])))])


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that marks the bytes in ``ranges``, ends included."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Bytes that surely begin a character other than white space; those that begin any wide space are left out.
_SOLID = _bytes((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))
_GRAPHIC = _bytes((0x21, 0x7E))
_LETTER = _bytes((0x41, 0x5A), (0x61, 0x7A))
# What may follow a word: line ends and marks, but no apostrophe, which may belong to it.
_MARK = _bytes((0x0A, 0x0A), (0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _cuts(raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of the texts between ``bounds`` of ``raw`` begin, and the end of the last one.

    A byte-level tokenizer never joins characters across these places: before a space
    that precedes another character, between a word and a mark, and after a single line end.
    """
    cut = np.zeros(len(raw) + 1, bool)
    cut[:-2] = (raw[:-1] == 0x20) & _SOLID[raw[1:]]
    letter = _LETTER[raw]
    letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)  # accented, but neither of the signs among them
    cut[1:-1] |= letter[:-1] & _MARK[raw[1:]]
    cut[2:-1] |= _GRAPHIC[raw[:-2]] & (raw[1:-1] == 0x0A) & _SOLID[raw[2:]]
    cut[bounds[1:][bounds[1:] > bounds[:-1]] - 1] = False  # a last space precedes nothing
    cut[bounds] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts with a byte-level tokenizer, each distinct piece of them once.

    Pieces and their ids are kept in Arrow arrays, a few bytes each.
    """

    def __init__(self, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark keeps the cores busy; threads would only take memory
        self.tokenizer = Tokenizer.from_buffer(model)
        self.tokenizer.encode_special_tokens = True  # the text of a special token is text like any other
        size = self.tokenizer.get_vocab_size()
        self.width = max(1, (size - 1).bit_length())
        self.token_bytes = np.array([len(self.tokenizer.id_to_token(k) or "") for k in range(size)])
        self.known = pa.array([], pa.large_string())
        self.known_ids = pa.array([], pa.large_list(pa.uint32()))

    def _each(self, pieces: list[str]) -> pa.Array:
        """The ids of each piece, encoded one by one."""
        found = [e.ids for k in range(0, len(pieces), 1024) for e in self.tokenizer.encode_batch_fast(pieces[k:k + 1024], add_special_tokens=False)]
        return pa.array(found, pa.large_list(pa.uint32()))

    def _words(self, words: pa.Array) -> pa.Array:
        """The ids of each word, encoded many at a time and told apart by the bytes of each token."""
        if not len(words) or self.tokenizer.normalizer is not None:
            return self._each(words.to_pylist())
        spaced = pc.starts_with(words, " ")
        lines = pc.if_else(spaced, words, pc.binary_join_element_wise(pa.scalar("\n", pa.large_string()), words, pa.scalar("", pa.large_string())))
        bounds = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset:lines.offset + len(lines) + 1]
        text = memoryview(lines.buffers()[2])
        parts = itertools.pairwise([*bounds[:-1:64].tolist(), int(bounds[-1])])
        found = [self.tokenizer.encode_batch_fast([str(text[a:b], "utf-8")], add_special_tokens=False)[0].ids for a, b in parts]
        ids = np.fromiter(itertools.chain.from_iterable(found), np.uint32)
        ends = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])
        added = ~spaced.to_numpy(zero_copy_only=False)
        places = np.stack([bounds[:-1], bounds[:-1] + added, bounds[1:]]) - bounds[0]
        at = np.searchsorted(ends, places)
        if at.max() >= len(ends) or np.any(ends[at] != places):
            return self._each(words.to_pylist())  # a tokenizer that drops or changes characters
        kept = np.ones(len(ids), bool)
        kept[at[0][added]] = False
        return pa.LargeListArray.from_arrays(np.concatenate([[0], np.cumsum(at[2] - at[1])]), ids[kept])

    def _encode_new(self, pieces: pa.Array) -> pa.Array:
        """The ids of each distinct piece."""
        word = pc.match_substring_regex(pieces, r"\A ?\pL+\z")
        other = pc.invert(word)
        order = np.argsort(np.concatenate([np.flatnonzero(word), np.flatnonzero(other)]))
        return pa.concat_arrays([self._words(pieces.filter(word)), self._each(pieces.filter(other).to_pylist())]).take(pa.array(order))

    def encode(self, texts: list[str] | pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        texts = (texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_string())).cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        if not len(texts) or bounds[0] == bounds[-1]:
            return [np.zeros(0, np.uint32)] * len(texts)
        raw, bounds = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]
        cuts = _cuts(raw, bounds)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(raw)])
        n = len(self.known)
        coded = pa.concat_arrays([self.known, pieces]).dictionary_encode()  # the known ones come first and keep their places
        places, ids = coded.indices[n:], pa.concat_arrays([self.known_ids, self._encode_new(coded.dictionary[n:])])
        found = ids.take(places)
        tokens, at = found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(cuts, bounds)]
        seen = np.bincount(places.to_numpy(), minlength=len(ids))
        keep = seen > 1  # most of those seen once never come again
        if self.known.nbytes <= KNOWN_CHARS:
            keep[:n] = True
        self.known, self.known_ids = coded.dictionary.filter(pa.array(keep)), ids.filter(pa.array(keep))
        return [tokens[a:b] for a, b in zip(at[:-1], at[1:])]


@functools.lru_cache(1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(model)


def write(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the shards to ``path``, in ascending doc_id order.

    ``tokenizer`` is the file of a byte-level tokenizer. Each document ends with
    the id END, so null and empty texts have one token. Rows without an id come
    first; rows that share one follow each other by a hash of their text.
    """
    prepare(docs.sparkSession)
    with open(tokenizer, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        ids, held, size = [], [], 0

        def shard() -> pa.RecordBatch:
            planes = [p._asdict() for p in planes_of(np.concatenate(held), encoder.width)]
            return pa.RecordBatch.from_pylist([{"doc_ids": ids, "doc_tokens": [len(h) for h in held], "planes": planes}], _SHARD)

        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64)
            at = 0
            while at < batch.num_rows:
                done = ends[at - 1] if at else 0
                stop = max(at + 1, int(np.searchsorted(ends, done + TEXT_BYTES, side="right")))
                part, at = batch.slice(at, stop - at), stop
                for doc_id, tokens in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    ids.append(doc_id)
                    held.append(np.append(tokens, np.uint32(END)))
                    size += len(held[-1])
                    if size >= SHARD_TOKENS:
                        yield shard()
                        ids, held, size = [], [], 0
        if held:
            yield shard()

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    ordered.mapInArrow(run, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def opened(shard: dict) -> WaveletMatrix:
    """The searchable tokens of one shard, given its row."""
    return WaveletMatrix(sum(shard["doc_tokens"]), [Plane(p["zeros"], p["bits"], p["ranks"]) for p in shard["planes"]])


def documents(spark: SparkSession, path: str) -> DataFrame:
    """A row per document read back from the shards at ``path``: doc_id, start (tokens of all documents before it), n_tokens and ids_crc32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                tokens, sizes = opened(shard).all(), np.array(shard["doc_tokens"])
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(tokens[end - size:end].astype("<u4").tobytes()) for end, size in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([shard["file"]] * len(sizes)), pa.array(shard["doc_ids"], pa.int64()), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64()),
                ], names=["file", "doc_id", "at", "n_tokens", "ids_crc32"])

    prepare(spark)
    shards = spark.read.schema(SHARD).parquet(path).withColumn("file", F.col("_metadata.file_name"))
    # One row a shard, so the running total over all of them fits one task.
    order = Window.orderBy(F.col("first").asc_nulls_first(), "file")
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, b: a + b)
    starts = shards.select("file", F.get("doc_ids", F.lit(0)).alias("first"), tokens.alias("tokens")).select("file", (F.sum("tokens").over(order) - F.col("tokens")).alias("before"))
    rows = shards.select("file", "doc_ids", "doc_tokens", "planes").mapInArrow(run, "file string, doc_id long, at long, n_tokens long, ids_crc32 long")
    return rows.join(starts, "file").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
