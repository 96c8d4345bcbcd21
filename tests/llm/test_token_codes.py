import os
import zlib
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import jobs
from quarry.llm.token_codes import DirectCodes, TokenReader, read_documents, write_tokens


def check(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()),
                  key=lambda r: (r[0] is not None, r[0]))
    want, start = [], 0
    for doc_id, text in rows:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = sorted(map(tuple, jobs.encode_corpus(documents).collect()), key=lambda r: r[1])
    if len({r[0] for r in want}) == len(want):
        assert found == want
    else:  # the order of rows with one id is open
        assert [r[0] for r in found] == [r[0] for r in want]
        assert sorted(r[2:] for r in found) == sorted(r[2:] for r in want)


def test_files_hold_the_ids_of_whole_texts(documents):
    check(documents)


def test_odd_texts(odd_documents, no_documents):
    check(odd_documents)
    check(no_documents)


@pytest.mark.parametrize("top", [1, 200, 256, 70_000, 1 << 32])
def test_every_token_can_be_read_alone(top):
    ids = np.random.default_rng(2).integers(0, top, 3000, dtype=np.uint32)
    codes = DirectCodes.from_bytes(DirectCodes.encode(ids).to_bytes())
    assert (codes.decode() == ids).all()
    assert [codes[i] for i in range(len(ids))] == ids.tolist()


def test_single_tokens_of_a_file(documents):
    file = write_tokens(documents, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), 1).first()
    reader = TokenReader(file.path)
    whole = np.concatenate([tokens for _, tokens in reader.documents()])
    assert len(whole) == file.n_tokens
    for place in range(0, len(whole), 50_001):
        assert reader[place] == whole[place]


def test_every_file_is_read_by_a_task_of_its_own(spark):
    documents = spark.range(400).selectExpr("id doc_id", "'made up' text")
    listed = [write_tokens(documents.where(f"doc_id % 8 = {i}"), os.path.join(os.environ["TOKENIZER_DIR"],
                                                                            jobs.TOKENIZER), 1) for i in range(8)]
    files = reduce(DataFrame.unionByName, [f.withColumn("start", F.lit(i)) for i, f in enumerate(listed)])
    found = read_documents(files).withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == 400 and len({r.task for r in found}) == 8
