"""BPE encoding and decoding of whole documents by tree concatenation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.common import read_documents, row_key, tokenizer_file, whole_text
from gridpulse.llm.word_pieces import WordEncoder, shared_encoder

#: Texts up to this many characters are encoded in one go.
LEAF_CHARS = 4096
#: Longer texts are cut into parts of this size, which are encoded as separate rows.
PART_CHARS = 1 << 16


def whole_tokens(encoding, shift: int = 0) -> list[tuple | None]:
    """What identifies each token: id, characters, and whether it begins and ends a word.

    A character can be split into several tokens, some of them alike. These are
    None, as their place inside the character is unknown.
    """
    spans, words = encoding.offsets, encoding.word_ids
    last, found = len(spans) - 1, []
    for k, (i, (a, b)) in enumerate(zip(encoding.ids, spans)):
        shared = (k > 0 and spans[k - 1][1] > a) or (k < last and spans[k + 1][0] < b)
        edges = k == 0 or words[k - 1] != words[k], k == last or words[k + 1] != words[k]
        found.append(None if shared else (i, a + shift, b + shift, *edges))
    return found


def join_encodings(encoder: WordEncoder, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray, window: int = 32) -> np.ndarray:
    """The ids of ``left + right``, given those of each side.

    A window around the join is encoded anew. Where it has a token in common
    with the left side, the same whole characters under the same id and at the
    same place in their word, the tokens before it are the left side's and those
    after it the window's; likewise on the right. Adjacent BPE tokens are valid
    in pairs, so one common token on each side makes the whole exact. Without
    one, the window doubles.
    """
    while True:
        tail, head = left[-window:], right[:window]
        whole = encoder.encode_short(tail + head)
        places = {token: k for k, token in enumerate(whole_tokens(whole)) if token}
        start = (0, 0) if len(tail) == len(left) else None
        if start is None:
            own = encoder.encode_short(tail)
            tokens = whole_tokens(own)
            for back in range(1, min(len(tokens), len(left_ids)) + 1):
                if own.ids[-back] != left_ids[-back]:
                    break
                # The first token's word may have begun before the window.
                if back < len(tokens) and (k := places.get(tokens[-back])) is not None:
                    start = (len(left_ids) - back, k)
                    break
        end = (len(right_ids), len(whole.ids)) if len(head) == len(right) else None
        if end is None:
            own = encoder.encode_short(head)
            tokens = whole_tokens(own, len(tail))
            for k, token in enumerate(tokens[:-1]):
                if k >= len(right_ids) or own.ids[k] != right_ids[k]:
                    break
                if (place := places.get(token)) is not None:
                    end = (k, place)
                    break
        if start and end and start[1] <= end[1]:
            middle = np.array(whole.ids[start[1] : end[1]], dtype="<u4")
            return np.concatenate([left_ids[: start[0]], middle, right_ids[end[0] :]])
        window *= 2


def join_all(encoder: WordEncoder, texts: list[str], ids: list[np.ndarray]) -> np.ndarray:
    """Join the encodings of consecutive texts pairwise, level by level."""
    while len(texts) > 1:
        pairs = range(0, len(texts) - 1, 2)
        joined = [join_encodings(encoder, texts[i], ids[i], texts[i + 1], ids[i + 1]) for i in pairs]
        rest = len(texts) % 2
        ids = joined + ids[len(ids) - rest :]
        texts = [texts[i] + texts[i + 1] for i in pairs] + texts[len(texts) - rest :]
    return ids[0]


def encode_text(encoder: WordEncoder, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """The ids of a text, from leaves of ``leaf_chars`` characters cut anywhere."""
    leaves = [text[i : i + leaf_chars] for i in range(0, len(text), leaf_chars)] or [""]
    return join_all(encoder, leaves, [np.frombuffer(encoder.encode(leaf), dtype="<u4") for leaf in leaves])


def _encode_rows(tokenizer, leaf_chars: int, keep_text: bool = False):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        for batch in batches:
            texts = batch.column("text")
            for at in range(0, batch.num_rows, 500):
                ids = [encode_text(encoder, t, leaf_chars).tobytes() for t in texts.slice(at, 500).to_pylist()]
                kept = batch.slice(at, 500).select([c for c in batch.schema.names if keep_text or c != "text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(ids, pa.binary())], [*kept.schema.names, "ids"])

    return encode


def _cut(part_chars: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"]
                for part, at in enumerate(range(0, len(text), part_chars)):
                    values = [row["key"], row["doc_id"], part, text[at : at + part_chars]]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, (pa.string(), pa.int64(), pa.int32(), pa.string()))], ["key", "doc_id", "part", "text"])

    return cut


def _join_parts(tokenizer):
    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        same = sum(r["part"] == 0 for r in rows)  # repeated rows bring equal parts
        rows = rows[::same]
        ids = join_all(shared_encoder(tokenizer.value), [r["text"] for r in rows], [np.frombuffer(r["ids"], dtype="<u4") for r in rows])
        return pa.table({"doc_id": pa.array([rows[0]["doc_id"]] * same, pa.int64()), "ids": pa.array([ids.tobytes()] * same, pa.binary())})

    return join


def share_tokenizer(spark: SparkSession, tokenizer_path: str):
    """The tokenizer file, read once and sent to all executors (a few MB)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_documents(docs: DataFrame, tokenizer_path: str, leaf_chars: int = LEAF_CHARS, part_chars: int = PART_CHARS) -> DataFrame:
    """Encode whole texts exactly as the tokenizers library does, without added special tokens.

    Returns ``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) for
    each row of ``docs``. A missing text counts as empty and has no ids;
    repeated rows are each returned.

    A text is cut into leaves at fixed lengths, the leaves are encoded apart,
    and each join is mended by encoding a growing window around it
    (:func:`join_encodings`). Texts over ``part_chars`` characters are cut into
    rows first, so that many tasks share the work of one text; such a text
    comes together again in one task, as it did in its row.
    """
    spark = docs.sparkSession
    tokenizer = share_tokenizer(spark, tokenizer_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    long = F.length("text") > part_chars
    short = rows.where(~long).mapInArrow(_encode_rows(tokenizer, leaf_chars), "doc_id long, ids binary")
    parts = rows.where(long).select(row_key().alias("key"), "doc_id", "text").mapInArrow(_cut(part_chars), "key string, doc_id long, part int, text string")
    encoded = parts.repartition("key", "part").mapInArrow(_encode_rows(tokenizer, leaf_chars, True), "key string, doc_id long, part int, text string, ids binary")
    joined = encoded.groupBy("key").applyInArrow(_join_parts(tokenizer), "doc_id long, ids binary")
    return short.unionByName(joined)


def _decode_rows(tokenizer):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = shared_encoder(tokenizer.value).library
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.frombuffer(v, dtype="<u4").tolist() for v in part.column("ids").to_pylist()]
                texts = library.decode_batch(ids, skip_special_tokens=False)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return decode


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text that the library decodes from ``ids``, special tokens included."""
    tokenizer = share_tokenizer(encoded.sparkSession, tokenizer_path)
    return encoded.select("doc_id", "ids").mapInArrow(_decode_rows(tokenizer), "doc_id long, ids binary, decoded string")


def encoded_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode every text; return the number of ids and digests of both results."""
    decoded = decode_documents(encode_documents(docs, tokenizer_path), tokenizer_path)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_digests_job(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode and decode the documents table with the lower-case word vocabulary."""
    return encoded_digests(read_documents(spark, tables_dir), tokenizer_path or tokenizer_file("word_bpe_49k.json"))
