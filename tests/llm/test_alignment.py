import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from verdant.llm.alignment import align_tokenizers, byte_level_table

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

TEXTS = [
    "The cat sat on the mat.",
    "The cat sat on the mat.",
    "the cats' unbelievable  acrobatics,\n\n it's 12345   times\t\tas good ",
    " leading and trailing   ",
    "日本語のテキスト と 🎉🎉 mixed spaces　here",
    "<|endoftext|> and </s> are plain <0x0A> text",
    "a ▁ sign that one tokenizer reads as a space",
    "",
    None,
    " ",
    "word " * 300 + "x" * 500,
]


@pytest.fixture(scope="module")
def tokens():
    """Tokens of whole texts, with their bytes, as the tokenizers themselves give them."""
    first, second = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    table = byte_level_table()

    def of(text):
        a = [(i, bytes(table[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([i - second.piece_to_id("<0x00>")]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if b"".join(x[1] for x in a) == whole == b"".join(x[1] for x in b) else ([], [])

    return of


def aligned_by_hand(texts, tokens):
    """All numbers of every text, from groups cut where the sets of token ends meet."""
    found = []
    for text in texts:
        sides = tokens(text) if text else ([], [])
        ends = []
        for side in sides:
            at, own = 0, []
            for _, raw in side:
                at += len(raw)
                own.append(at)
            ends.append(own)
        groups, before = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for (i, _), e in zip(side, own) if before < e <= cut] for side, own in zip(sides, ends)])
            before = cut
        found.append((sides, groups, Counter((a, b) for g in groups for a in g[0] for b in g[1])))
    docs = Counter(pair for _, _, links in found for pair in links)
    most = {}
    for (a, _), n in docs.items():
        most[a] = max(most.get(a, 0), n)
    out = []
    for (a, b), groups, links in found:
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        best = sum(n for pair, n in links.items() if docs[pair] == most[pair[0]])
        total = sum(n * docs[pair] for pair, n in links.items())
        out.append((len(a), len(b), len(groups), sum(links.values()), best, total, hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


def test_equals_tokens_of_whole_texts(documents, tokens):
    docs = documents(TEXTS, extra=["n_a", "chunk", "pairs"]).repartition(3)
    rows = [tuple(r)[1:] for r in align_tokenizers(docs, *FILES).orderBy("doc_id").collect()]
    assert rows == aligned_by_hand(TEXTS, tokens)
    assert rows[6] == rows[7] == rows[8] == (0, 0, 0, 0, 0, 0, "")


def test_counts_documents_over_the_whole_corpus(documents, tokens):
    texts = TEXTS[:-1] + ["cats sat", "The mat. The mat.", "unbelievable cats on the"]
    docs = documents(texts).repartition(4)
    rows = [tuple(r)[1:] for r in align_tokenizers(docs, *FILES).orderBy("doc_id").collect()]
    assert rows == aligned_by_hand(texts, tokens)


def test_repeated_rows_and_missing_ids_are_documents_of_their_own(documents, tokens):
    texts = ["the cat", "the cat", "the dog"]
    rows = align_tokenizers(documents(texts, ids=[4, 4, None]), *FILES).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 4, 4]
    assert sorted(tuple(r)[1:] for r in rows) == sorted(aligned_by_hand(texts, tokens))


def test_empty_table(documents):
    assert align_tokenizers(documents(["x"]).limit(0), *FILES).collect() == []
