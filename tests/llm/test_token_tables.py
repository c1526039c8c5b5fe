import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import orc

from sitelens.llm import token_tables
from sitelens.llm.packing import tokenizer_definition


def plain_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_definition(token_tables.TOKENIZER))
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [token_tables.END] for t in texts]


def test_strings_encode_like_whole_texts():
    # Made-up texts with every kind of boundary between words, signs and white space.
    parts = ["a", "B", "z", " ", "  ", "\n", "\t", "\r\n", ".", ",", "'", "'s", "'ll", "don't", "é", "漢", "\xa0", "　", " ", "5", "12", "-", "😀", "…", " word", "<|endoftext|>", "\x0b", "\x1c", "\x00", "\x85", "ß"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(20_000)] + [None, ""]
    ids, offsets = token_tables.ByteTokenizer(tokenizer_definition(token_tables.TOKENIZER), token_tables.END).encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == plain_ids(texts)


def test_tokens_come_back_in_document_order(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(token_tables, "SPAN", 2)
    folder = f"{tmp_path}/tokens"
    token_tables.write_tokens(docs.repartition(5), folder, tokenizer_definition(token_tables.TOKENIZER))
    texts = {(r.doc_id, r.text): ids for r, ids in zip(docs.collect(), plain_ids([r.text for r in docs.collect()]), strict=True)}
    stored = sorted(token_tables.read_tokens(spark, folder).collect(), key=lambda r: (r.block, r.before))
    assert sorted(r.ids for r in stored) == sorted(texts.values())
    assert [r.doc_id or 0 for r in stored] == sorted(r.doc_id or 0 for r in docs.collect())
    found = {(r.start, r.n_tokens): r for r in token_tables.token_digests(spark, folder).collect()}
    start = 0
    for row in stored:
        digest = found.pop((start, len(row.ids)))
        assert digest.doc_id == row.doc_id and digest.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += len(row.ids)
    assert not found


def test_files_allow_skipping_by_document(spark, docs, tmp_path):
    folder = f"{tmp_path}/tokens"
    token_tables.write_tokens(docs, folder, tokenizer_definition(token_tables.TOKENIZER))
    some = token_tables.read_tokens(spark, folder, [7, 9, 999])
    assert sorted(r.doc_id for r in some.collect()) == [7, 9]
    plan = some._jdf.queryExecution().toString()
    assert "PushedFilters: [In(doc_id, [7,9,999])]" in plan
    files = [orc.ORCFile(path) for path in tmp_path.glob("tokens/*.orc")]
    assert files and all(f.compression == "ZSTD" for f in files)


def test_tokens_of_an_empty_table(spark, no_docs, tmp_path):
    folder = f"{tmp_path}/tokens"
    token_tables.write_tokens(no_docs, folder, tokenizer_definition(token_tables.TOKENIZER))
    assert token_tables.token_digests(spark, folder).count() == 0
