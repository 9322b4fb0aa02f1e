"""Token ids of documents in compact binary files, written and read by tasks.

A file holds the documents of one range of ids in ascending order. Their token
ids follow each other in range-coded blocks (see ``id_coder``); an index with
every document's id and token count comes last, and a trailer says where it
starts. Blocks are written and read one at a time.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.files import new_file, open_existing, open_new
from ledgerlens.llm.id_coder import BLOCK_IDS, HEADER, BlockDamaged, decode_block, encode_block
from ledgerlens.llm.words import Texts, find_words, slices, span_hashes
from ledgerlens.session import run_dir, ship_package, staged
from ledgerlens.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
TRAILER = struct.Struct("<QQI4s")
END_MAGIC = b"IDX1"
REMEMBERED_WORDS = 500_000
MANIFEST_SCHEMA = "path string, first_id long, n_docs long, n_tokens long"


class WordTokenizer:
    """Encodes texts word by word, for tokenizers that drop white space and so never join words.

    The library encodes each distinct word once; the ids of a text are put
    together from those of its words. Remembered words are dropped when there are
    too many.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.ids, self.first = np.zeros(1 << 20, np.int32), np.zeros(REMEMBERED_WORDS + 1, np.int64)

    def _learn(self, words: list[str], hashes: list[int]) -> None:
        at = len(self.slots)
        for word_hash, encoding in zip(hashes, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)):
            ids, begin = encoding.ids, self.first[at]
            while begin + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.ids[begin:begin + len(ids)] = ids
            self.slots[word_hash] = at
            at += 1
            if at >= len(self.first) - 1:
                self.first = np.concatenate([self.first, np.zeros_like(self.first)])
            self.first[at] = begin + len(ids)

    def encode(self, texts: Texts, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by ``end_id``, and the number of ids of each text."""
        words = find_words(texts)
        hashes, where, inverse = np.unique(span_hashes(texts.data, words.start, words.end), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.slots) + len(keys) > REMEMBERED_WORDS:
            self._forget()
        new = [i for i, key in enumerate(keys) if key not in self.slots]
        if new:
            data = texts.data.tobytes()
            spans = zip(words.start[where[new]].tolist(), words.end[where[new]].tolist())
            self._learn([data[a:b].decode() for a, b in spans], [keys[i] for i in new])
        slots = np.array([self.slots[key] for key in keys], dtype=np.int64)[inverse]
        begin, n = self.first[slots], self.first[slots + 1] - self.first[slots]
        total = np.zeros(len(n) + 1, dtype=np.int64)
        np.cumsum(n, out=total[1:])
        counts = total[words.first[1:]] - total[words.first[:-1]] + 1
        out = np.full(int(counts.sum()), end_id, dtype=np.uint32)
        every = np.arange(int(total[-1]))
        # Each earlier text has put one end id before a word.
        out[np.repeat(words.owner(), n) + every] = self.ids[np.repeat(begin - total[:-1], n) + every]
        return out, counts


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(definition)


def _close(out, ids: np.ndarray, counts: np.ndarray) -> None:
    """Write the index and the trailer, and close the file."""
    index = zlib.compress(np.stack([ids, counts]).astype("<i8").tobytes())
    out.write(index + TRAILER.pack(out.tell(), len(ids), zlib.crc32(index), END_MAGIC))
    out.close()


def _write_files(folder: str, definition, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        ids, counts, held, path, out = [], [], [], None, None
        waiting = 0

        def flush(least: int) -> None:
            nonlocal held, waiting
            while waiting >= least and waiting:
                joined = np.concatenate(held)
                out.write(encode_block(joined[:BLOCK_IDS], tokenizer.vocabulary))
                held, waiting = [joined[BLOCK_IDS:]], max(0, len(joined) - BLOCK_IDS)

        for batch in batches:
            for rows, texts in slices(batch):
                if out is None:
                    path = new_file(folder, ".ids")
                    out = open_new(path)
                encoded, n = tokenizer.encode(texts, end_id)
                held.append(encoded)
                waiting += len(encoded)
                ids.append(rows.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))
                counts.append(n)
                flush(BLOCK_IDS)
        if out is None:
            return
        flush(1)
        ids, counts = np.concatenate(ids), np.concatenate(counts)
        _close(out, ids, counts)
        yield pa.RecordBatch.from_arrays([pa.array([path]), *(pa.array([int(x)]) for x in (ids[0], len(ids), counts.sum()))],
                                         names=["path", "first_id", "n_docs", "n_tokens"])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order; returns the table of finished files.

    A null text encodes as empty, so it has the end id alone. Rows that repeat an
    id follow each other in order of their texts. Ids must not be null: rows
    without one are left out.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    in_order = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return staged(in_order.mapInArrow(_write_files(folder, definition, end_id), MANIFEST_SCHEMA))


def read_documents(path: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, token counts, token ids) of runs of whole documents of a file, a block or more at a time."""
    with open_existing(path) as file:
        size = file.seek(0, 2)
        file.seek(size - TRAILER.size)
        begin, n, crc, magic = TRAILER.unpack(file.read(TRAILER.size))
        file.seek(begin)
        index = file.read(size - TRAILER.size - begin)
        if magic != END_MAGIC or zlib.crc32(index) != crc:
            raise BlockDamaged(f"damaged index in {path}")
        ids, counts = np.frombuffer(zlib.decompress(index), "<i8").reshape(2, n)
        ends = np.cumsum(counts)
        file.seek(0)
        done, taken, held = 0, 0, np.zeros(0, np.uint32)
        while file.tell() < begin:
            header = file.read(HEADER.size)
            block = decode_block(header, file.read(HEADER.unpack(header)[4]))
            held = np.concatenate([held, block])
            last = int(np.searchsorted(ends, taken + len(held), "right"))
            if last > done:
                n_ids = int(ends[last - 1]) - taken
                yield ids[done:last], counts[done:last], held[:n_ids]
                held, taken, done = held[n_ids:], taken + n_ids, last


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
            for ids, counts, tokens in read_documents(path):
                ends = np.cumsum(counts)
                data = memoryview(tokens.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (b - n):4 * b]) for b, n in zip(ends.tolist(), counts.tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ends - counts + before), pa.array(counts), pa.array(sums, pa.int64())],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])
                before += int(ends[-1])


def token_file_digests(files: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files of a written table.

    ``start`` counts the ids of all documents before it, over all files.
    """
    # One row per file.
    before = F.sum("n_tokens").over(Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))
    ship_package(files.sparkSession)
    one_each = placed.repartitionByRange(max(1, files.count()), "before")
    return one_each.mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_ids_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files in shared storage and describe what reading them gives.

    The tokenizer's file is taken from the folder in $TOKENIZER_DIR.
    """
    files = write_token_files(read_table(spark, base_dir, "documents"), run_dir(spark, "token-ids"),
                              os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return token_file_digests(files)
