"""Storing a tokenised corpus in compressed blocks.

Token ids get canonical Huffman codes of a limited length, made from their
counts over the whole corpus. A block holds whole documents in ascending order
of doc_id and can be decoded without any other. The bit offset of every 512th
code of a document is stored, so a reader decodes all these stretches at once,
each step looking up the next code of every stretch in one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.staging import in_slices, staged
from ledgerflow.llm.tokens import default_tokenizer, encoder
from ledgerflow.session import new_run_dir
from ledgerflow.sources.tables import read_table

END_ID = 0
MAX_BITS = 20
STRETCH = 512
BLOCK_TOKENS = 1 << 18

ENCODED = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("n", pa.int64()), ("payload", pa.binary()),
                     ("offsets", pa.binary())])
BLOCK = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("sizes", pa.list_(pa.int64())), ("payload", pa.binary()), ("offsets", pa.list_(pa.int64()))])


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Code length of each symbol (0: never used) by the package-merge method."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols don't fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights, merged, single = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(max_bits):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        single.append(order < len(used))
    take = 2 * len(used) - 2
    for level in reversed(single):
        symbols = int(level[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol: the lengths alone determine them."""
    codes, code, last = np.zeros(len(lengths), np.uint32), 0, 0
    order = np.lexsort((np.arange(len(lengths)), lengths))
    for s in order[np.searchsorted(lengths[order], 1):]:
        code <<= int(lengths[s]) - last
        last = int(lengths[s])
        codes[s] = code
        code += 1
    return codes


def encode_documents(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, lengths: np.ndarray
                     ) -> tuple[list[bytes], list[bytes]]:
    """Codes and stretch offsets of documents that lie one after another in ``ids``.

    A document's codes fill whole 32-bit words, so documents can be regrouped later.
    """
    size = lengths[ids].astype(np.int64)
    end = np.cumsum(size)
    start = end - size
    first = np.cumsum(sizes) - sizes
    bits = np.add.reduceat(size, first)
    n_words = (bits + 31) // 32
    word = np.cumsum(n_words) - n_words
    start += np.repeat(32 * word - start[first], sizes)
    # Each code touches at most two words. No two codes share a bit, so adding
    # them up sets the bits, exactly even in doubles.
    wide = codes[ids].astype(np.uint64) << (64 - (start & 31) - size).astype(np.uint64)
    total = int(n_words.sum()) + 1
    words = np.bincount(start >> 5, (wide >> np.uint64(32)).astype(np.float64), total)
    words += np.bincount((start >> 5) + 1, (wide & np.uint64(0xFFFFFFFF)).astype(np.float64), total)
    words = words.astype(">u4")
    return ([words[w:w + n].tobytes() for w, n in zip(word, n_words)],
            [(start[f:f + n:STRETCH] - 32 * w).astype("<u8").tobytes() for f, n, w in zip(first, sizes, word)])


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every value of the next bits."""
    bits = int(lengths.max(initial=1))
    used = np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spread = 1 << (bits - lengths[order].astype(np.int64))
    symbols = np.repeat(order, spread).astype(np.uint32)
    symbols = np.append(symbols, np.zeros((1 << bits) - len(symbols), np.uint32))
    return symbols, lengths[symbols].astype(np.int64), bits


def decode_block(payload: bytes, offsets: np.ndarray, sizes: np.ndarray,
                 table: tuple[np.ndarray, np.ndarray, int]) -> np.ndarray:
    """The ids of a block's documents, one after another."""
    symbols, lengths, bits = table
    words = np.append(np.frombuffer(payload, ">u4"), 0).astype(np.uint64)
    pairs = (words[:-1] << np.uint64(32)) | words[1:]
    per_doc = -(-sizes // STRETCH)
    stretch = np.full(len(offsets), STRETCH)
    stretch[np.cumsum(per_doc) - 1] = sizes - (per_doc - 1) * STRETCH
    place = np.cumsum(stretch) - stretch
    longest_first = np.argsort(-stretch, kind="stable")
    at, place = offsets[longest_first].astype(np.int64), place[longest_first]
    live = len(at) - np.searchsorted(np.sort(stretch), np.arange(stretch.max(initial=0)), side="right")
    out = np.zeros(int(sizes.sum()), np.uint32)
    for step, n in enumerate(live):
        here = at[:n]
        key = (pairs[here >> 5] >> (64 - bits - (here & 31)).astype(np.uint64)) & np.uint64((1 << bits) - 1)
        key = key.astype(np.int64)
        out[place[:n] + step] = symbols[key]
        at[:n] = here + lengths[key]
    return out


def _tokenise(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, np.array([end_id], "<u4").tobytes()
        for batch in in_slices(batches):
            ids = pa.array([encode(t.as_py()) + end for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids binary")


def _count_tokens(tokenised: DataFrame) -> np.ndarray:
    """How often each id occurs; as many numbers as the vocabulary has entries."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in in_slices(batches):
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    rows = tokenised.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max([0, *(r.id for r in rows)]) + 1, np.int64)
    for r in rows:
        counts[r.id] = r.n
    return counts


def write_token_file(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID,
                     max_bits: int = MAX_BITS) -> None:
    """Tokenise all documents and store them as compressed blocks under ``path``.

    ``path/blocks`` holds the blocks, ``path/codes`` the code length of each id.
    Every document ends with ``end_id``; a null or empty text is that id alone.
    Only doc_id and text are read. Rows that share a doc_id are stored each for
    itself; rows without one come first.
    """
    spark = docs.sparkSession
    tokenised = staged(_tokenise(docs, tokenizer or default_tokenizer(), end_id), "token-ids")
    lengths = code_lengths(_count_tokens(tokenised), max_bits)
    codes = canonical_codes(lengths)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Parts hold consecutive ranges of doc_id; where exactly they end doesn't matter.
    bounds = np.unique(tokenised.approxQuantile("doc_id", [i / n_parts for i in range(1, n_parts)], 0.1 / n_parts))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = batch.column("ids").to_pylist()
            sizes = np.array([len(t) // 4 for t in texts])
            payloads, offsets = encode_documents(np.frombuffer(b"".join(texts), "<u4"), sizes, codes, lengths)
            part = [-1 if d is None else int(np.searchsorted(bounds, d, side="right")) for d in batch.column("doc_id").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(payloads, pa.binary()), pa.array(offsets, pa.binary())], ENCODED.names)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before, held, rows = None, 0, 0, []

        def block() -> pa.RecordBatch:
            doc_ids, sizes, payloads, offsets = zip(*rows)
            bits = np.cumsum([0, *(8 * len(p) for p in payloads[:-1])])
            joined = np.concatenate([np.frombuffer(o, "<u8").astype(np.int64) + b for o, b in zip(offsets, bits)])
            values = (part, before, doc_ids, sizes, b"".join(payloads), joined)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, BLOCK)], BLOCK.names)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (row[0] != part or held >= BLOCK_TOKENS):
                    yield block()
                    before, held, rows = before + held, 0, []
                if row[0] != part:
                    part, before = row[0], 0
                rows.append(row[1:])
                held += row[2]
        if rows:
            yield block()

    (tokenised.mapInArrow(encode, "part int, doc_id long, n long, payload binary, offsets binary")
     .repartition(n_parts, "part").sortWithinPartitions("part", "doc_id", "payload")
     .mapInArrow(group, "part int, start long, doc_ids array<long>, sizes array<long>, payload binary, offsets array<long>")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    spark.createDataFrame([(bytes(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codes")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a stored corpus: doc_id, start (ids of all documents before it) and ids."""
    lengths = np.frombuffer(spark.read.parquet(f"{path}/codes").first().lengths, np.uint8)
    blocks = spark.read.parquet(f"{path}/blocks")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(lengths)
        for batch in batches:
            for b in batch.to_pylist():
                sizes = np.array(b["sizes"])
                ids = decode_block(b["payload"], np.array(b["offsets"]), sizes, table).astype("<u4")
                starts = np.cumsum(sizes) - sizes
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(b["start"] + b["before"] + starts, pa.int64()),
                     pa.array([ids[i:i + n].tobytes() for i, n in zip(starts, sizes)], pa.binary())],
                    ["doc_id", "start", "ids"])

    total = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    # One row per part of the file, so the running sum over all of them is small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum(total).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").mapInArrow(read, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as a token file, read it back and describe what came out."""
    path = new_run_dir(spark, "token-file")
    write_token_file(read_table(spark, folder, "documents"), path)
    return read_token_file(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
