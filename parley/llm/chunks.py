"""BPE encoding and decoding that reuses content-defined chunks.

Texts are cut where a space follows a visible character and a rolling hash over
the bytes before it ends in ``bits`` zeros, so equal passages fall into equal
chunks wherever they stand, and each distinct chunk is encoded once per worker.
Every join is encoded again with the words around it and compared; where the ids
differ, both chunks are encoded as one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parley.llm.blocks import blocks, texts_of
from parley.llm.encoding import CHUNK_BITS, encoder_of, share_tokenizer

def encode_texts(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False, bits: int = CHUNK_BITS) -> DataFrame:
    """One row for each input row: its ids under a byte-level tokenizer, and the text decoded from them.

    Returns ``doc_id, n_tokens, ids, decoded``, or with ``digests`` the SHA-256
    of the comma-separated ids and of the decoded text in place of both. Null and
    empty texts give no ids and an empty text. Repeated rows and ids are encoded
    as often as they occur. Other columns are not read.
    """
    shared = share_tokenizer(documents.sparkSession, tokenizer_path)
    schema = "doc_id long, n_tokens long, " + ("ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>, decoded string")

    def encode(batches):
        encoder = encoder_of(shared)
        vocabulary = encoder.token_bytes()
        decimals = [str(i).encode() for i in range(len(vocabulary))]
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            for block in blocks(batch.column("text")):
                ids, ends = encoder.encode_chunks(block, bits)
                each = np.split(ids, ends[:-1])
                columns = {"doc_id": batch.column("doc_id").slice(block.first_row, block.n), "n_tokens": pa.array([len(x) for x in each], pa.int64())}
                each = [x.tolist() for x in each]
                decoded = [b"".join(map(vocabulary.__getitem__, x)) for x in each]
                if digests:
                    columns["ids_sha256"] = pa.array([sha(b",".join(map(decimals.__getitem__, x))) for x in each], pa.string())
                    columns["decoded_sha256"] = pa.array([sha(x) for x in decoded], pa.string())
                else:
                    columns["ids"] = pa.array(each, pa.list_(pa.int32()))
                    columns["decoded"] = pa.array([x.decode("utf-8", "replace") for x in decoded], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return texts_of(documents, id_col, text_col).mapInArrow(encode, schema)
