"""Token ids, decoded texts and token counts of whole documents.

Ids are exactly those of the tokenizer file (see ``bpe``). The file is read once on the driver and
broadcast (its size is fixed), so executors need no access to it.

Defined results: a null or empty text has no tokens; repeated rows give repeated results; columns
other than ``doc_id`` and ``text`` are not read; an empty table gives an empty result. Characters
newer than Python's Unicode tables may be lower-cased or split unlike the tokenizer's own library.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gasgrid.llm import bpe
from gasgrid.llm.tables import read, rows, texts, tokenizer_spec

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def encode_texts(docs: DataFrame, spec: str, decode: bool = False) -> DataFrame:
    """``doc_id``, ``token_ids`` and, if asked for, the text ``decoded`` from those ids."""
    sent = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches):
        coder = bpe.load(sent.value)
        for ids, batch in rows(batches):
            found = [bpe.encode(coder, text) for text in batch]
            ends = np.cumsum([0] + [len(x) // 4 for x in found])
            tokens = pa.array(np.frombuffer(b"".join(found), "<i4"))
            out = [ids, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens)]
            if decode:
                out.append(pa.array([bpe.decode(coder, x) for x in found], pa.string()))
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "token_ids", "decoded"][:len(out)])

    return texts(docs).mapInArrow(
        run, "doc_id long, token_ids array<int>" + ", decoded string" * decode)


def count_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each text.

    Which vocabulary strings encode alone as one token is proved beforehand, by encoding each of
    them. A pre-token found among these counts one; only the rest is merged, and counts of pieces
    already met are remembered.
    """
    sc = docs.sparkSession.sparkContext
    sent = sc.broadcast((spec, bpe.whole_tokens(bpe.load(spec))))

    def run(batches):
        spec, whole = sent.value
        coder = bpe.load(spec)
        counts = bpe.Counts(coder, whole)
        for ids, batch in rows(batches):
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(t.encode()) for t in batch], pa.int64()),
                 pa.array([counts.of(t) for t in batch], pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    return texts(docs).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def encoded_documents(spark: SparkSession, folder: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Number of byte-level tokens per document, and digests of its ids and of its decoded text."""
    found = encode_texts(read(spark, folder, "documents"),
                         tokenizer_spec(BYTE_TOKENIZER, tokenizer_dir), decode=True)
    return found.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in tokens, and whether it is longer than a context of ``limit``."""
    found = count_tokens(read(spark, folder, "documents"),
                         tokenizer_spec(WORD_TOKENIZER, tokenizer_dir))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
