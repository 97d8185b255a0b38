"""Token ids of a corpus as flat binary files that a training job maps into memory.

A dataset is a folder of numbered parts.  Each part has three little-endian files:

* ``NAME.ids``: the token ids of its documents one after another, as unsigned
  integers of 2 bytes if the vocabulary allows it, else 4;
* ``NAME.offsets``: unsigned 64-bit integers, where each document starts in the
  ids, and last the number of ids;
* ``NAME.docs``: signed 64-bit document ids; the least value stands for NULL.

Parts are in ascending order of document id (NULL first).  The number of ids
before a part, its base, is the sum of the sizes of the parts before it.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from struct import pack

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplink.llm.bpe import WORDS, byte_letters
from snaplink.llm.files import open_folder
from snaplink.llm.pieces import PieceCache, Remembered

NO_ID = np.iinfo(np.int64).min
BATCH_TEXTS = 256
SPECIAL_WAYS = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
LATIN = re.compile(r"[\x00-\u024f]*").fullmatch


@dataclass(frozen=True)
class TokenPart:
    """One part of a dataset: its files' common name, its sizes and its base."""

    name: str
    documents: int
    tokens: int
    base: int = 0


@dataclass(frozen=True)
class TokenDataset:
    """Parts in order, the folder that holds them and the width of an id in bytes."""

    folder: str
    width: int
    parts: tuple[TokenPart, ...]


@lru_cache(1)
def _tokenizer_cache(path: str, width: int) -> PieceCache:
    """Encoder of texts by the tokenizers library; a worker keeps it from task to task.

    Where the file's pre-tokenizer is plain byte-level splitting, new words in Latin letters go
    straight to the library's model.  All else, such as special tokens, takes the library's whole way.
    """
    from tokenizers import Tokenizer, models

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    kind = {2: "H", 4: "I"}[width]
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    split = spec["pre_tokenizer"] or {}
    model = spec["model"]
    plain = (
        model["type"] == "BPE" and not any(model.get(k) for k in SPECIAL_WAYS)
        and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        and not spec["normalizer"] and not spec["post_processor"]
    )
    special = [t["content"] for t in spec["added_tokens"]]
    letters = {b: c for c, b in byte_letters().items()}
    if plain:  # the library's own cache of words costs more than it saves behind this one
        merges = [tuple(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokenizer.model = models.BPE(model["vocab"], merges, cache_capacity=0)
    tokenize = tokenizer.model.tokenize

    space = letters[ord(" ")]

    def encode_letters(word: str) -> bytes:
        ids = [t.id for t in tokenize(word)]
        return pack(f"<{len(ids)}{kind}", *ids)

    def encode_word(word: str) -> bytes:
        return encode_letters(word.encode().decode("latin-1").translate(letters))

    words = Remembered(encode_word, 100_000)

    def encode(piece: str) -> bytes:
        if plain and piece[:1] == " " and LATIN(piece):
            if piece[1:].isalpha():  # a single word; ASCII letters stand for themselves
                return encode_letters(space + piece[1:]) if piece.isascii() else encode_word(piece)
            if not any(s in piece for s in special):
                return b"".join(map(words.__getitem__, WORDS.findall(piece)))
        ids = tokenizer.encode(piece, add_special_tokens=False).ids
        return pack(f"<{len(ids)}{kind}", *ids)

    return PieceCache(encode)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", parts: int | None = None) -> TokenDataset:
    """Encode every text, end it with ``end_id`` and write the ids to ``folder``.

    The folder must be one that all executors share, and ``tokenizer_file`` a path
    that each can read.  A text of NULL counts as empty; repeated document ids are
    kept side by side.  Each task writes files under names of its own, and only those of tasks that
    finished belong to the dataset, so a lost executor does no harm.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = len(json.load(f)["model"]["vocab"])
    width = 2 if max(vocabulary, end_id) < 1 << 16 else 4
    spark = docs.sparkSession
    count = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    end = np.array([end_id], f"<u{width}").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer_cache(tokenizer_file, width)
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex}"
        documents = total = 0
        with (system.open_output_stream(f"{path}/{name}.ids") as ids,
              system.open_output_stream(f"{path}/{name}.offsets") as offsets,
              system.open_output_stream(f"{path}/{name}.docs") as keys):
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_TEXTS):
                    rows = batch.slice(at, BATCH_TEXTS)
                    coded = [encode(t or "") + end for t in rows.column(1).to_pylist()]
                    sizes = np.array([len(x) // width for x in coded], np.uint64)
                    offsets.write((total + np.cumsum(sizes) - sizes).astype("<u8").tobytes())
                    keys.write(rows.column(0).fill_null(NO_ID).to_numpy().astype("<i8").tobytes())
                    ids.write(b"".join(coded))
                    documents += len(coded)
                    total += int(sizes.sum())
            offsets.write(np.array([total], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "documents": [documents], "tokens": [total]})

    written = (
        docs.select(F.col(doc_id).cast("bigint"), F.col(text))
        .repartitionByRange(count, doc_id).sortWithinPartitions(doc_id, text)
        .mapInArrow(write, "part bigint, name string, documents bigint, tokens bigint")
        .collect()  # one row for each file
    )
    written.sort(key=lambda r: r["part"])
    bases = accumulate((r["tokens"] for r in written), initial=0)
    return TokenDataset(folder, width, tuple(
        TokenPart(r["name"], r["documents"], r["tokens"], b) for r, b in zip(written, bases)))


def map_part(dataset: TokenDataset, part: TokenPart) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of one part, mapped into memory where the file system allows it."""
    system, path = open_folder(dataset.folder)

    def load(kind: str, dtype: str, length: int) -> np.ndarray:
        file = f"{path}/{part.name}.{kind}"
        if not length:
            return np.zeros(0, dtype)
        if isinstance(system, fs.LocalFileSystem):
            return np.memmap(file, dtype, "r", shape=(length,))
        with system.open_input_file(file) as f:
            return np.frombuffer(f.read_buffer(), dtype, length)

    return (load("ids", f"<u{dataset.width}", part.tokens), load("offsets", "<u8", part.documents + 1),
            load("docs", "<i8", part.documents))


def read_token_documents(spark: SparkSession, dataset: TokenDataset) -> DataFrame:
    """Read a dataset's files back: one row per document with its place and a checksum of its ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32
    of its ids as little-endian unsigned 32-bit integers, whatever their width in the file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = TokenPart(**row)
                ids, offsets, docs = map_part(dataset_place, part)
                for lo in range(0, part.documents, 4096):
                    at = offsets[lo: lo + 4097].astype(np.int64)
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:])]
                    keys = np.array(docs[lo: lo + 4096], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys, mask=keys == NO_ID), pa.array(part.base + at[:-1]), pa.array(np.diff(at)),
                         pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    dataset_place = TokenDataset(dataset.folder, dataset.width, ())
    rows = [(p.name, p.documents, p.tokens, p.base) for p in dataset.parts]
    parts = spark.createDataFrame(rows, "name string, documents bigint, tokens bigint, base bigint")
    return parts.repartition(max(1, len(rows))).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
