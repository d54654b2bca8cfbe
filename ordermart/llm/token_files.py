"""Read and write a tokenized corpus as grammar-compressed binary files.

A corpus directory contains ``tokens-<number>.rpg`` files in ascending ``doc_id`` order and a Parquet ``index`` table
with one row per shard. The index is committed last. Each file is a series of self-contained shards of whole
documents. The shard layout is (all little-endian):

    header      "RPG1", then as uint32: bytes per symbol and counts of documents, terminals, rules, sequence symbols
    doc_ids     int64 per document
    sizes       uint32 per document: token count
    alphabet    uint32 per terminal: token id
    lengths     uint32 per terminal and rule: expanded length in tokens
    rules       two symbols per rule
    sequence    the symbols that expand to the shard's tokens
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, least, lit

from ordermart import files
from ordermart.llm.arrays import sizes_to_offsets, unflatten
from ordermart.llm.frames import get_document_texts, stored
from ordermart.llm.grammar import Grammar, compress
from ordermart.llm.tasks import (
    Batches,
    prepare_output_dir,
    map_batches,
    open_input,
    open_output,
)
from ordermart.llm.tokens import TOKEN_DTYPE, EncodedBatch, Vocabulary
from ordermart.operators.scans import sum_before, with_scans
from ordermart.session import get_shuffle_partitions

_SHARD_TEXT_BYTES = 5 << 20
_MAGIC = b"RPG1"
_HEADER = struct.Struct("<4s5I")


def write_token_files(docs: DataFrame, corpus_dir: str, vocabulary: Vocabulary) -> None:
    """Tokenize each document, append ``vocabulary.end_id``, and write the token ids to a new or empty directory.

    Null or empty text encodes to just ``end_id``. A very long text produces an oversized shard. Rows with a null
    ``doc_id`` are dropped, the rest are deduplicated by id (``deduplicate_by_id``), and other columns are ignored.
    Empty input produces an empty index.
    """
    write = partial(
        _write_file,
        folder_uri=prepare_output_dir(docs.sparkSession, corpus_dir),
        vocabulary=vocabulary,
    )
    sorted_docs = (
        get_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    shards = stored(
        map_batches(
            sorted_docs,
            write,
            "file string, offset long, size long, first_id long, n_tokens long",
        )
    )
    with_scans(shards, [], ["first_id"], start=sum_before("n_tokens")).write.parquet(
        f"{corpus_dir}/index"
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values that can be read with ``numpy.frombuffer``.
    """
    decode = partial(_decode_documents, folder_uri=files.to_uri(spark, corpus_dir))
    shards = _repartition_index(spark.read.parquet(f"{corpus_dir}/index"))
    return map_batches(
        shards, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(
    spark: SparkSession, corpus_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the corpus tokens in ``[start, stop)``, returning one row of ``start`` and ``ids`` per overlapping shard.

    Only overlapping shards are read, and only the grammar rules that overlap the range are expanded.
    """
    index = spark.read.parquet(f"{corpus_dir}/index")
    overlapping = index.filter(
        greatest("start", lit(start)) < least(expr("start + n_tokens"), lit(stop))
    )
    decode = partial(
        _decode_range,
        folder_uri=files.to_uri(spark, corpus_dir),
        start=start,
        stop=stop,
    )
    return map_batches(
        _repartition_index(overlapping), decode, "start long, ids binary"
    )


def _repartition_index(index: DataFrame) -> DataFrame:
    """Repartition explicitly: the index is tiny relative to the decoding work, so its size must not set parallelism."""
    return index.repartition(get_shuffle_partitions(index.sparkSession), "start")


def _write_file(batches: Batches, folder_uri: str, vocabulary: Vocabulary) -> Batches:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = f"tokens-{TaskContext.get().partitionId():07d}.rpg"
    entries = []
    with open_output(folder_uri, file_name) as stream:
        for shard in vocabulary.encode(
            chain([first_batch], batches), _SHARD_TEXT_BYTES
        ):
            entry = {
                "file": file_name,
                "offset": stream.tell(),
                "size": stream.write(_serialize(shard)),
            }
            entries.append(
                entry | {"first_id": int(shard.doc_ids[0]), "n_tokens": len(shard.ids)}
            )
    yield pa.RecordBatch.from_pylist(entries)


def _serialize(shard: EncodedBatch) -> bytes:
    alphabet, rules, lengths, sequence = compress(shard.ids)
    header = _HEADER.pack(
        _MAGIC,
        sequence.itemsize,
        len(shard.doc_ids),
        len(alphabet),
        len(rules),
        len(sequence),
    )
    sections = (
        shard.doc_ids.astype("<i8"),
        np.diff(shard.bounds).astype("<u4"),
        alphabet,
        lengths,
        rules,
        sequence,
    )
    return b"".join([header, *(section.tobytes() for section in sections)])


def _deserialize(content: bytes) -> tuple[np.ndarray, np.ndarray, Grammar]:
    magic, symbol_bytes, num_docs, num_terminals, num_rules, num_symbols = (
        _HEADER.unpack_from(content)
    )
    if magic != _MAGIC:
        raise ValueError("The index points to something that is no token shard")
    layout = np.dtype(
        [
            ("doc_ids", "<i8", (num_docs,)),
            ("sizes", "<u4", (num_docs,)),
            ("alphabet", TOKEN_DTYPE, (num_terminals,)),
            ("lengths", "<u4", (num_terminals + num_rules,)),
            ("rules", f"<u{symbol_bytes}", (num_rules, 2)),
            ("sequence", f"<u{symbol_bytes}", (num_symbols,)),
        ]
    )
    shard = np.frombuffer(content, layout, 1, _HEADER.size)[0]
    return (
        shard["doc_ids"],
        shard["sizes"].astype(np.int64),
        Grammar(*(shard[field] for field in Grammar._fields)),
    )


def _read_shards(
    batches: Batches, folder_uri: str
) -> Iterator[tuple[int, np.ndarray, np.ndarray, Grammar]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_input(f"{folder_uri}/{entry['file']}") as stream:
            content = stream.read_at(entry["size"], entry["offset"])
        yield entry["start"], *_deserialize(content)


def _decode_documents(batches: Batches, folder_uri: str) -> Batches:
    for shard_start, doc_ids, sizes, grammar in _read_shards(batches, folder_uri):
        offsets = sizes_to_offsets(sizes)
        columns = (
            doc_ids,
            shard_start + offsets[:-1],
            sizes,
            unflatten(grammar.decode(), offsets),
        )
        yield pa.record_batch(list(columns), ["doc_id", "start", "n_tokens", "ids"])


def _decode_range(batches: Batches, folder_uri: str, start: int, stop: int) -> Batches:
    for shard_start, _, sizes, grammar in _read_shards(batches, folder_uri):
        begin = max(start - shard_start, 0)
        end = min(stop - shard_start, int(sizes.sum()))
        yield pa.record_batch(
            {
                "start": [shard_start + begin],
                "ids": [grammar.decode_range(begin, end).tobytes()],
            }
        )
