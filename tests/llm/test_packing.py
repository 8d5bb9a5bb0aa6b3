import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from verdant.llm.packing import WordTokenizer, best_fill, pack_documents


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_give_the_same_ids_as_whole_texts(tokenizer_path):
    with open(tokenizer_path, encoding="utf-8") as file:
        ours = WordTokenizer(file.read())
    theirs = Tokenizer.from_file(tokenizer_path)
    pick = random.Random(1)
    letters = "aB é.,'!&ßΣ1 \n\t-_<|>́ x·“"
    texts = ["", "Don't  stop\t\tit", "x <|endoftext|> y", "<|ENDOFTEXT|>", "ΟΔΟΣ Σας", *("".join(pick.choice(letters) for _ in range(pick.randint(0, 14))) for _ in range(3000))]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == theirs.encode(text, add_special_tokens=False).ids, text


def test_best_fill_matches_all_subsets():
    pick = random.Random(2)
    for _ in range(200):
        lengths = [pick.randint(1, 30) for _ in range(pick.randint(1, 8))]
        counts = {n: lengths.count(n) for n in lengths}
        capacity = pick.randint(max(lengths), 60)
        sums = {max(lengths)}
        rest = sorted(lengths)[:-1]
        for n in rest:
            sums |= {s + n for s in sums}
        taken = best_fill(counts, capacity)
        assert all(taken[n] <= counts[n] for n in taken)
        assert sum(n * c for n, c in taken.items()) == max(s for s in sums if s <= capacity)


def test_every_token_lies_in_one_piece_and_sequences_are_full(documents, tokenizer_path):
    pick = random.Random(3)
    texts = [" ".join(pick.choice(["green", "leaf", "a1", "soil,"]) for _ in range(pick.choice([0, 3, 40, 200, 900]))) for _ in range(300)] + [None, "", *["same text here"] * 50]
    docs = documents(texts, extra=("start", "ids")).repartition(3)
    theirs = Tokenizer.from_file(tokenizer_path)
    want = {i: [*theirs.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = pack_documents(docs, tokenizer_path, capacity=128).collect()
    got, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == r.length and r.doc_tokens == len(want[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        got[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: [x for _, ids in sorted(p) for x in ids] for i, p in got.items()} == want
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128 and end & (end - 1) == 0  # full, or a power of two that needs no padding


def test_empty_table(documents, tokenizer_path):
    assert pack_documents(documents([]), tokenizer_path).count() == 0
