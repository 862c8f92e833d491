"""Token counts, packing and training order against the tokenizer library and the ids themselves."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from kpimart.llm.packing import balance, pack
from kpimart.llm.token_counts import SPACE, VOCABULARY, count_tokens, read_pieces
from kpimart.llm.training_order import _short, permute, read_training_order, write_training_order

from .conftest import ODD, prose


def byte_ids(texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return [e.ids + [1] for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_unigram_tokenizer(documents):
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    library = Tokenizer(models.Unigram(pieces, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement=SPACE, prepend_scheme="always", split=True)
    pick = random.Random(2)
    texts = [*ODD, "  a  ", "<s> <0x41>", f"a{SPACE}b"]
    texts += ["".join(pick.choice("aab  \n<s>0xé日\U0001F600,.the") for _ in range(30)) for _ in range(300)]
    expected = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [r["n_tokens"] for r in count_tokens(documents(texts)).orderBy("doc_id").collect()] == expected


def test_packing_returns_every_id_once(documents):
    texts = [*ODD, "<|endoftext|>", *(prose(k, 40 * k) for k in range(40))]
    rows = pack(documents(texts).coalesce(1)).collect()
    ids = {k: [] for k in range(len(texts))}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(ids[row["doc_id"]])
        ids[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert list(ids.values()) == byte_ids(texts)
    sequences = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0)
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(map(len, ids.values())) // 2048)


def test_costs_are_balanced():
    lengths = np.array([1000] * 4 + [10] * 400)
    cost = np.zeros(4)
    for _, _, size, sequence, _ in balance(lengths, 2048):
        cost[sequence] += size * size
    assert cost.max() < 1.1 * cost.min()


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 1000, 4097):
        assert sorted(permute(np.arange(size), size, 7)) == list(range(size))
    assert (permute(np.arange(1000), 1000, 1) != permute(np.arange(1000), 1000, 2)).any()


def test_training_order_round_trip(documents, tmp_path):
    texts = [*ODD, *(prose(k, 300) for k in range(30))]
    files = write_training_order(documents(texts).coalesce(1), str(tmp_path), length=64)
    rows = read_training_order(files, length=64).collect()
    flat = sum(byte_ids(texts), [])
    flat += [1] * (-len(flat) % 64)
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    shuffled = permute(np.arange(len(rows)), len(rows), 0)
    given = {r["slot"]: np.frombuffer(r["ids"], "<u2").tolist() for r in rows}
    assert [given[slot] for slot in shuffled] == [flat[k : k + 64] for k in range(0, len(flat), 64)]
    assert sorted(np.frombuffer(r["ids"], "<u2").tolist() for r in rows) == sorted(flat[k : k + 64] for k in range(0, len(flat), 64))
    rest = {r["slot"]: r["ids"] for r in read_training_order(files, start=40, length=64).collect()}
    assert rest == {r["slot"]: r["ids"] for r in rows if r["slot"] >= 40}


def test_ids_beyond_16_bits_are_refused():
    assert _short(np.array([0, 65535], np.uint32)).tolist() == [0, 65535]
    with pytest.raises(ValueError):
        _short(np.array([65536], np.uint32))


def test_no_documents(documents, tmp_path):
    assert count_tokens(documents([])).collect() == pack(documents([])).collect() == []
    assert read_training_order(write_training_order(documents([]), str(tmp_path))).collect() == []
