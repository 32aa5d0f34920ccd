"""Token ids in binary files that can be read one document at a time.

A file is a row of independent zstandard frames, each with its own checksum. A document's ids
(unsigned 32-bit, little-endian) fill one frame, or several if it is very long. After them come
a skippable frame that lists the documents (id and token count) and a seek table in the public
"seekable format" of zstandard: each frame's compressed size, content size and checksum. A
reader fetches the two tables at the end, then only the frames it wants. Any zstandard tool
decompresses a whole file to the plain ids.
"""

from __future__ import annotations

import re
import struct
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tokenizer_files import tokenizer_content
from marquee.session import scratch_path
from marquee.sources.tables import read_table

FRAME_BYTES = 1 << 22
DOCUMENTS_MAGIC = 0x184D2A50  # a skippable frame of our own
SEEK_TABLE_MAGIC = 0x184D2A5E  # a skippable frame that holds a seek table
SEEKABLE_MAGIC = 0x8F92EAB1  # the last four bytes of a seekable file
HAS_CHECKSUMS = 0x80

# The published pattern by which byte-level BPE splits text before it merges bytes.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

MANIFEST = "file string, part int, documents long, tokens long"


class TokenFileWriter:
    """Writes documents one after another to an open binary stream."""

    def __init__(self, stream):
        self.stream = stream
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int, int]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        for at in range(0, max(len(ids), 1), FRAME_BYTES):
            content = ids[at:at + FRAME_BYTES]
            frame = self.compressor.compress(content)
            self.stream.write(frame)
            self.frames.append((len(frame), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.documents.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.tokens += len(ids) // 4

    def finish(self) -> None:
        table = zstandard.compress(np.array(self.documents, "<i8").reshape(-1, 3).tobytes())
        self.stream.write(struct.pack("<II", DOCUMENTS_MAGIC, len(table)) + table)
        self.frames.append((len(table) + 8, 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        entries = np.array(self.frames, "<u4").tobytes()
        self.stream.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(entries) + 9) + entries)
        self.stream.write(struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC))


class TokenFile:
    """Reads documents from an open, seekable binary file of ``size`` bytes."""

    def __init__(self, file, size: int):
        self.file = file
        n_frames, _, magic = struct.unpack("<IBI", self._at(size - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("not a seekable token file")
        table_at = size - 9 - 12 * n_frames
        self.frames = np.frombuffer(self._at(table_at, 12 * n_frames), "<u4").reshape(-1, 3)
        self.offsets = np.append(0, np.cumsum(self.frames[:, 0].astype(np.int64)))
        listed = self._at(int(self.offsets[-2]) + 8, int(self.frames[-1, 0]) - 8)
        documents = np.frombuffer(zstandard.decompress(listed), "<i8").reshape(-1, 3)
        self.doc_ids = [int(d) if known else None for d, known, _ in documents]
        self.tokens = documents[:, 2]
        each = np.maximum(1, -(-self.tokens * 4 // FRAME_BYTES))
        self.first_frame = np.append(0, np.cumsum(each))
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, offset: int, length: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(length)

    def document(self, i: int) -> bytes:
        """The ids of the i-th document, from its own frames alone."""
        parts = []
        for frame in range(self.first_frame[i], self.first_frame[i + 1]):
            compressed, length, checksum = map(int, self.frames[frame])
            content = self.decompressor.decompress(self._at(int(self.offsets[frame]), compressed), max_output_size=length)
            if len(content) != length or xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != checksum:
                raise ValueError(f"frame {frame} is damaged")
            parts.append(content)
        return b"".join(parts)


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: printable characters of Latin-1
    stand for themselves, and the other bytes take the letters from U+0100 on in turn."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {byte: chr(byte) for byte in printable} | {byte: chr(0x100 + i) for i, byte in enumerate(others)}


class KnownPieces(dict):
    """The ids of pieces of text; the tokenizers library is asked when a piece is first looked up.

    Ids are unsigned 32-bit little-endian integers. Pieces in use stay known: ``forget`` drops those
    that were not looked up since it was last called.
    """

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content.decode())
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.specials = {token.content: struct.pack("<I", i) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.older: dict[str, bytes] = self.specials
        self.chars = 0

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            tokens = self.model.tokenize(piece.encode().decode("latin-1").translate(self.letters))
            ids = array("I", [token.id for token in tokens]).tobytes()
        self[piece] = ids
        self.chars += len(piece)
        return ids

    def forget(self) -> None:
        self.older = {**self, **self.specials}
        self.clear()
        self.chars = 0


class WordCachingEncoder:
    """Encodes texts as the tokenizers library does, but asks it only once for each piece of text.

    Pieces are cut as the tokenizer itself cuts text: at special tokens' strings, then by its split
    pattern. After every ``max_chars`` characters of new pieces, those out of use are forgotten.
    """

    def __init__(self, content: bytes, max_chars: int = 4_000_000):
        self.pieces = KnownPieces(content)
        specials = self.pieces.specials
        self.special = re.compile("(" + "|".join(map(re.escape, specials)) + ")" if specials else "(?!)")
        self.max_chars = max_chars

    def split(self, text: str) -> list[str]:
        if not self.special.search(text):
            return PIECE.findall(text)
        parts = self.special.split(text)  # every second part is a special token's string
        return [piece for i, part in enumerate(parts) for piece in ([part] if i % 2 else PIECE.findall(part))]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as unsigned 32-bit little-endian integers."""
        if self.pieces.chars > self.max_chars:
            self.pieces.forget()
        return b"".join(map(self.pieces.__getitem__, self.split(text)))


@lru_cache(maxsize=1)
def word_caching_encoder(content: bytes) -> WordCachingEncoder:
    return WordCachingEncoder(content)


def write_token_files(docs: DataFrame, folder: str, tokenizer: bytes, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write them to files in ``folder`` in ascending doc_id order.

    ``end_id`` closes each document. A null text is an empty document; null ids come first.
    Each task writes under a name of its own and then renames the file, so a task that is run
    again replaces its file as a whole. ``folder`` must be shared storage.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    end = struct.pack("<I", end_id)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, base = fs.FileSystem.from_uri(folder)
        name = f"tokens-{part:06d}.zst"
        store.create_dir(base, recursive=True)
        temporary = f"{base}/.{name}-{uuid.uuid4().hex}"
        with store.open_output_stream(temporary) as stream:
            writer = TokenFileWriter(stream)
            encoder = word_caching_encoder(shared.value)
            for batch in batches:
                for doc_id, text in zip(*batch.columns):
                    writer.add(doc_id.as_py(), encoder.encode(text.as_py()) + end)
            writer.finish()
        store.move(temporary, f"{base}/{name}")
        yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()),
                                          "documents": [len(writer.documents)], "tokens": [writer.tokens]})

    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
         .mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of the documents in ``folder``, or only of those in ``doc_ids``.

    ``start`` counts the ids of all documents before this one. ``ids`` holds unsigned 32-bit
    little-endian integers. Of files, only one manifest row each passes through the driver.
    """
    files, start = [], 0
    for row in spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").orderBy("part").toLocalIterator():
        files.append((row["file"], start))
        start += row["tokens"]
    wanted = None if doc_ids is None else set(doc_ids)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for name, start in ((r["file"], r["start"]) for batch in batches for r in batch.to_pylist()):
            size = store.get_file_info(f"{base}/{name}").size
            with store.open_input_file(f"{base}/{name}") as source:
                file = TokenFile(source, size)
                starts = start + np.cumsum(file.tokens) - file.tokens
                chosen = [i for i, d in enumerate(file.doc_ids) if wanted is None or d in wanted]
                for at in range(0, len(chosen), 256):
                    some = chosen[at:at + 256]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array([file.doc_ids[i] for i in some], pa.int64()),
                        "start": starts[some], "n_tokens": file.tokens[some],
                        "ids": pa.array([file.document(i) for i in some], pa.binary())})

    listed = spark.createDataFrame(files, "file string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def store_document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                          folder: str | None = None) -> DataFrame:
    """Write every document's token ids to binary files, read them back, and return where each
    document lies and a checksum of its ids. An empty table gives no rows."""
    folder = folder or scratch_path(spark, "token-files")
    tokenizer = tokenizer_content("byte_bpe_50k.json", tokenizer_dir)
    write_token_files(read_table(spark, tables_dir, "documents"), folder, tokenizer, end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
